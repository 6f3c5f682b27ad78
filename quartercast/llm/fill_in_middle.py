"""Apply and invert the fill-in-the-middle (FIM) transform, which teaches a causal model to infill.

A text is split into prefix, middle and suffix, and each section into chunks of a bounded number of
code points, keyed by document and output position. A secondary sort orders them: repartition by
document and sort within partitions, the DataFrame equivalent of
``repartitionAndSortWithinPartitions``. The chunks are then hashed incrementally. To restore a text,
the stream is split at its sentinels, using only the output and its form, and sorted again by
section. Those chunks are already co-located, so that sort needs no shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quartercast.llm.frames import (
    Batches,
    Columns,
    column,
    passthrough_columns,
    map_batches,
    slices,
    to_utf8,
)

_PREFIX, _MIDDLE, _SUFFIX, _END = range(4)

# Section order for each form. A plain text is all prefix and has no sentinel.
_SECTION_ORDERS = {
    "psm": (_PREFIX, _SUFFIX, _MIDDLE),
    "spm": (_SUFFIX, _PREFIX, _MIDDLE),
}
_PLAIN = "plain"

_SPLIT_COLUMNS = ("n", "form", "prefix_chars", "middle_chars")


@dataclass(frozen=True)
class FimSettings:
    """Split and sentinel settings. A text's random draws depend only on its id and the seed."""

    seed: int = 1
    # The percentage of texts to transform, and the percentage of those that use SPM order.
    rearranged_percent: int = 90
    suffix_first_percent: int = 20
    # Sentinel tokens that mark the start of the prefix, middle and suffix.
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    piece_chars: int = 16_384

    def __post_init__(self) -> None:
        if not all(
            0 <= p <= 100 for p in (self.rearranged_percent, self.suffix_first_percent)
        ):
            raise ValueError("percentages must be from 0 to 100")
        if self.piece_chars < 1:
            raise ValueError("a piece must hold at least one character")
        can_overlap = any(
            left[start:].startswith(right) or right.startswith(left[start:])
            for left, right in product(self.sentinels, repeat=2)
            for start in range(left == right, len(left))
        )
        if len(set(self.sentinels) - {""}) != 3 or can_overlap:
            raise ValueError(
                "restoring needs three sentinels that can't overlap in any text"
            )


def _plan_splits(
    docs: DataFrame,
    settings: FimSettings,
    id_col: str,
    text_col: str,
    keep_cols: Sequence[Column],
) -> DataFrame:
    """Return each row's ``text``, ``form``, split points and ``details`` for the result."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{settings.seed}:"), column(id_col).cast("string")), 256
    )
    text = F.coalesce(to_utf8(text_col).cast("string"), F.lit(""))
    df = docs.select(
        text.alias("text"), digest.alias("digest"), F.struct(*keep_cols).alias("row")
    )
    text, n = F.col("text"), F.col("n")
    draws = [
        F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("long")
        for i in range(4)
    ]
    is_plain = (n == 0) | (draws[2] % 100 >= settings.rearranged_percent)
    for sentinel in settings.sentinels:
        is_plain |= text.contains(sentinel)
    is_suffix_first = draws[3] % 100 < settings.suffix_first_percent
    split_a, split_b = (draw % (n + 1) for draw in draws[:2])
    split_cols = {
        "form": F.when(is_plain, _PLAIN).when(is_suffix_first, "spm").otherwise("psm"),
        "prefix_chars": F.when(~is_plain, F.least(split_a, split_b)),
        "middle_chars": F.when(~is_plain, F.abs(split_a - split_b)),
    }
    plan_df = df.withColumn("n", F.length(text).cast("long")).withColumns(split_cols)
    return plan_df.select(
        "text", *split_cols, F.struct("row.*", *_SPLIT_COLUMNS).alias("details")
    )


def _schema_with_details(fields: str, df: DataFrame) -> StructType:
    return StructType.fromDDL(fields).add("details", df.schema["details"].dataType)


def _take_rows(values: pa.Array, indices: Iterable[int | None]) -> pa.Array:
    return values.take(pa.array(indices, pa.int64()))


def _chunk_sections(
    plan_df: DataFrame, split_fn: Callable[..., list[str]], size: int
) -> DataFrame:
    """Chunk the sections that ``split_fn`` returns per row. Only a row's last chunk has details.

    ``document`` is a row id that is only compared within a task. ``route`` is the partition key. It
    is derived from the content, so a retried task partitions its rows the same way. It also
    includes the input partition id, to avoid skew from heavily duplicated rows.
    """

    def chunk_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slices(batches):
            records = []
            plans = batch.drop_columns(["details", "document", "route"]).to_pylist()
            for row, plan in enumerate(plans):
                chunks = [
                    section[start : start + size]
                    for section in split_fn(**plan)
                    for start in range(0, max(1, len(section)), size)
                ]
                position = 0
                for chunk_number, chunk in enumerate(chunks, 1):
                    details_row = row if chunk_number == len(chunks) else None
                    records.append((chunk.encode(), position, row, details_row))
                    position += len(chunk)
            contents, positions, rows, details_rows = zip(*records)
            keys = (
                _take_rows(batch[name], rows) for name in ("document", "form", "route")
            )
            yield contents, positions, *keys, _take_rows(batch["details"], details_rows)

    route = F.hash(*plan_df.drop("details").columns, F.spark_partition_id())
    keyed_df = plan_df.withColumns(
        {"document": F.monotonically_increasing_id(), "route": route}
    )
    fields = "piece binary, position long, document long, form string, route int"
    return map_batches(keyed_df, chunk_batches, _schema_with_details(fields, plan_df))


def _build_output_chunks(plan_df: DataFrame, settings: FimSettings) -> DataFrame:
    """Build the FIM output chunks, partitioned by document and sorted by position."""

    def build_sections(
        text: str, form: str, prefix_chars: int, middle_chars: int
    ) -> list[str]:
        if form == _PLAIN:
            return [text]
        offsets = 0, prefix_chars, prefix_chars + middle_chars, len(text)
        return [
            settings.sentinels[s] + text[offsets[s] : offsets[s + 1]]
            for s in _SECTION_ORDERS[form]
        ]

    chunks = _chunk_sections(plan_df, build_sections, settings.piece_chars)
    return (
        chunks.repartition("route")
        .sortWithinPartitions("document", "position")
        .drop("route")
    )


class _SentinelSplitter:
    """A streaming parser that splits one FIM output at its sentinels and computes its SHA-256."""

    def __init__(self, form: str | None, sentinels: Sequence[bytes]) -> None:
        self.digest = hashlib.sha256()
        self._awaited = [
            (section, sentinels[section]) for section in _SECTION_ORDERS.get(form, ())
        ]
        self._section = _PREFIX if form == _PLAIN else None
        self._held = b""
        self._has_stray_text = False

    def feed(self, chunk: bytes) -> list[tuple[int, bytes]]:
        """Parse a chunk into (section, bytes) segments, buffering any possible partial sentinel."""
        self.digest.update(chunk)
        buffer, segments = self._held + chunk, []
        while self._awaited and self._awaited[0][1] in buffer:
            next_section, sentinel = self._awaited.pop(0)
            before, _, buffer = buffer.partition(sentinel)
            segments.append((self._section, before))
            self._section = next_section
        end = (
            max(0, len(buffer) - len(self._awaited[0][1]) + 1)
            if self._awaited
            else len(buffer)
        )
        segments.append((self._section, buffer[:end]))
        self._held = buffer[end:]
        self._has_stray_text |= any(
            text for section, text in segments if section is None
        )
        return [
            (section, text)
            for section, text in segments
            if text and section is not None
        ]

    @property
    def is_sound(self) -> bool:
        """Whether the chunks parsed so far are a complete, valid output for the form."""
        return (
            self._section is not None and not self._awaited and not self._has_stray_text
        )


def _restore_source_chunks(chunks: DataFrame, settings: FimSettings) -> DataFrame:
    """Convert ordered FIM output chunks back into ordered chunks of the source texts.

    Adds ``output_sha256`` and the validity flag ``is_sound`` to the details.
    """
    sentinels = [sentinel.encode() for sentinel in settings.sentinels]

    def parse_batches(batches: Batches) -> Iterator[Columns]:
        splitter, position = None, 0
        for batch in slices(batches):
            records = []
            columns = batch["piece"], batch["form"], batch["details"].is_valid()
            for row, (chunk, form, is_last) in enumerate(
                zip(*(c.to_pylist() for c in columns))
            ):
                splitter = splitter or _SentinelSplitter(form, sentinels)
                for section, segment in splitter.feed(chunk):
                    records.append((segment, section, position, None, None, row, None))
                    position += len(segment)
                if is_last:
                    summary = splitter.digest.hexdigest(), splitter.is_sound
                    records.append((b"", _END, position, *summary, row, row))
                    splitter, position = None, 0
            if records:
                *chunk_cols, rows, details_rows = zip(*records)
                yield *chunk_cols, _take_rows(batch["document"], rows), _take_rows(
                    batch["details"], details_rows
                )

    fields = (
        "piece binary, section byte, position long, output_sha256 string, is_sound boolean,"
        " document long"
    )
    details = F.struct(F.col("details").alias("row"), "output_sha256", "is_sound")
    return (
        map_batches(chunks, parse_batches, _schema_with_details(fields, chunks))
        .sortWithinPartitions("document", "section", "position")
        .select("piece", F.when(F.col("section") == _END, details).alias("details"))
    )


def _assemble_chunks(chunks: DataFrame, with_text: bool) -> DataFrame:
    """Reduce each document's ordered chunks to ``sha256``, ``details`` and optionally ``text``."""

    def assemble_batches(batches: Batches) -> Iterator[Columns]:
        digest, buffer = hashlib.sha256(), []
        for batch in slices(batches):
            last_chunk_mask = batch["details"].is_valid()
            digests = []
            texts = []
            for chunk, is_last in zip(
                batch["piece"].to_pylist(), last_chunk_mask.to_pylist()
            ):
                digest.update(chunk)
                if with_text:
                    buffer.append(chunk)
                if is_last:
                    digests.append(digest.hexdigest())
                    texts.append(b"".join(buffer) if with_text else None)
                    digest, buffer = hashlib.sha256(), []
            yield digests, texts, batch["details"].filter(last_chunk_mask)

    schema = _schema_with_details("sha256 string, text string", chunks)
    return map_batches(chunks.select("piece", "details"), assemble_batches, schema)


def apply_fim(
    docs: DataFrame,
    settings: FimSettings = FimSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, split metadata, FIM ``output`` and ``output_sha256``.

    ``n`` is the text length in code points. ``form`` is the section order, ``psm`` or ``spm``, and
    ``prefix_chars`` and ``middle_chars`` are section lengths, which may be 0. The form is
    ``plain``, with null lengths, if the text isn't sampled, is null or empty, or contains a
    sentinel. Long texts just produce more chunks. A null id is seeded like an empty one, duplicate
    rows give duplicate results, and an empty input gives an empty result. Result columns replace
    ``keep`` columns of the same name.
    """
    keep_cols = passthrough_columns(keep, [*_SPLIT_COLUMNS, "output", "output_sha256"])
    chunks = _build_output_chunks(
        _plan_splits(docs, settings, id_col, text_col, keep_cols), settings
    )
    result_cols = F.col("text").alias("output"), F.col("sha256").alias("output_sha256")
    return _assemble_chunks(chunks, with_text=True).select("details.*", *result_cols)


def invert_fim(
    examples: DataFrame,
    settings: FimSettings = FimSettings(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Invert each row's ``output``, returning its ``keep`` columns, ``form`` and ``restored`` text.

    A null output is treated as empty. ``restored`` is null if the form is null or unknown, or if
    the output doesn't start with the form's first sentinel or is missing a later one.
    """
    output = F.coalesce(to_utf8("output").cast("string"), F.lit("")).alias("text")
    details = F.struct(*passthrough_columns(keep, ["form", "restored"]), "form").alias(
        "details"
    )
    plan_df = examples.select(output, "form", details)
    chunks = _chunk_sections(plan_df, lambda text, form: [text], settings.piece_chars)
    restored = F.when(F.col("details.is_sound"), F.col("text")).alias("restored")
    texts = _assemble_chunks(_restore_source_chunks(chunks, settings), with_text=True)
    return texts.select("details.row.*", restored)


def round_trip(
    docs: DataFrame,
    settings: FimSettings = FimSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Run :func:`apply_fim` and :func:`invert_fim` in one pass, returning digests instead of texts.

    The digests are ``output_sha256`` and ``restored_sha256``. After chunking, no task holds a whole
    text in memory.
    """
    keep_cols = passthrough_columns(
        keep, [*_SPLIT_COLUMNS, "output_sha256", "restored_sha256"]
    )
    chunks = _build_output_chunks(
        _plan_splits(docs, settings, id_col, text_col, keep_cols), settings
    )
    return _assemble_chunks(
        _restore_source_chunks(chunks, settings), with_text=False
    ).select(
        "details.row.*",
        "details.output_sha256",
        F.col("sha256").alias("restored_sha256"),
    )

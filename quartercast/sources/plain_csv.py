"""Fast path for most CSV extract lines: validate with one regex, then parse in Arrow batches.

A plain line has no escape sequences, and every value is in canonical format and within its type's
range. It yields the same record as ``extracts.parse_lines``, which is the fallback for all other
lines, valid or not.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructField, StructType

# 29 February is only valid in leap years, so it is left to the fallback parser.
_DATE_PATTERN = (
    r"[12]\d{3}-((0[1-9]|1[0-2])-(0[1-9]|1\d|2[0-8])"
    r"|(0[13-9]|1[0-2])-(29|30)|(0[13578]|1[02])-31)"
)
_VALUE_PATTERNS = {
    "string": r'"([^"\\\x00\r\n]|"")*"|[^,"\\\x00\r\n]+',
    "bigint": r"-?\d{1,18}",
    "int": r"-?\d{1,9}",
    "boolean": "true|false",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
}
_NEVER_MATCH_PATTERN = r"[^\s\S]"


def _build_field_pattern(field: StructField, is_required: bool) -> str:
    data_type = field.dataType
    pattern = _VALUE_PATTERNS.get(data_type.simpleString(), _NEVER_MATCH_PATTERN)
    if (
        isinstance(data_type, DecimalType)
        and 0 < data_type.scale < data_type.precision <= 18
    ):
        pattern = rf"-?\d{{1,{data_type.precision - data_type.scale}}}(\.\d{{1,{data_type.scale}}})?"
    return f"({pattern})" if is_required else rf"({pattern}|\\N)?"


def parse_plain_lines(
    lines: DataFrame, schema: StructType, required: Collection[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the typed records parsed from plain lines, and the remaining lines unchanged."""
    pattern = (
        r"\A"
        + ",".join(
            _build_field_pattern(field, field.name in required) for field in schema
        )
        + r"\z"
    )
    arrow_schema = to_arrow_schema(schema)

    def filter_lines(batch: pa.RecordBatch, keep_plain: bool) -> pa.Array:
        is_plain = pc.and_(
            batch["is_text"], pc.match_substring_regex(batch["value"], pattern)
        )
        return batch["value"].filter(pc.equal(is_plain, keep_plain))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert_options = csv.ConvertOptions(
            column_types=arrow_schema,
            null_values=["", r"\N"],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        )
        for batch in batches:
            if (
                plain_lines := filter_lines(batch, True)
                .to_numpy(zero_copy_only=False)
                .tolist()
            ):
                # Prepend a blank line so the reader doesn't mistake data for a byte order mark.
                csv_bytes = b"\n".join([b"", *plain_lines, b""])
                read_options = csv.ReadOptions(
                    column_names=arrow_schema.names,
                    block_size=len(csv_bytes),
                    use_threads=False,
                )
                table = csv.read_csv(
                    pa.BufferReader(csv_bytes),
                    read_options,
                    convert_options=convert_options,
                )
                yield from table.to_batches()

    def select_unmatched_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"value": filter_lines(batch, False)})

    line = F.col("value")
    is_text = F.is_valid_utf8(line) & (line != "")
    binary_df = lines.select(line.cast("binary"), is_text.alias("is_text"))
    unmatched_df = binary_df.mapInArrow(select_unmatched_lines, "value binary").select(
        line.cast("string")
    )
    return binary_df.mapInArrow(parse_batches, schema), unmatched_df

"""SentencePiece encoding and decoding, using Viterbi search driven by an Aho-Corasick automaton.

The automaton scans a text once. At each position, its output links list the pieces that end there,
and each piece relaxes that position's best score. This is sufficient for a unigram model. A BPE
model's scores are merge ranks, so a piece may only extend a path if running BPE on the path's last
piece and the new piece reproduces that pair. Exactly one path satisfies this constraint at every
step, and it matches running BPE on the whole text. In both cases the ids match SentencePiece's.
"""

from __future__ import annotations

import math
import os
from array import array
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from quartercast.llm.arrays import sizes_to_offsets, factorize, to_list_array
from quartercast.llm.frames import (
    Batches,
    Columns,
    column,
    passthrough_columns,
    map_batches,
    map_texts,
)
from quartercast.llm.texts import TextBatch

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's space marker, and the penalty it subtracts from the lowest score for unknown pieces.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0

# Only word-sized segments tend to repeat. Skipping longer ones also bounds the cache's memory use.
_SEGMENT_CACHE_SIZE = 2**18
_MAX_CACHED_LENGTH = 32
_PAIR_CACHE_SIZE = 2**17

_Piece = ModelProto.SentencePiece


class PieceAutomaton:
    """An Aho-Corasick automaton over the pieces. State 0 is the root."""

    def __init__(self, pieces: Sequence[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.piece = [""]
        for piece in pieces:
            state = 0
            for character in piece:
                state = self.children[state].setdefault(character, len(self.children))
                if state == len(self.children):
                    self.children.append({})
                    self.piece.append("")
            self.piece[state] = piece
        # Failure links point to the longest proper suffix that is a state, and output links to the
        # longest that is a complete piece.
        self.failure = [0] * len(self.children)
        self.output = [0] * len(self.children)
        queue = deque(self.children[0].values())
        while queue:
            parent = queue.popleft()
            for character, state in self.children[parent].items():
                suffix = self.failure[state] = self.step(
                    self.failure[parent], character
                )
                self.output[state] = (
                    suffix if self.piece[suffix] else self.output[suffix]
                )
                queue.append(state)

    def step(self, state: int, character: str) -> int:
        """Return the next state after consuming a character."""
        while state and character not in self.children[state]:
            state = self.failure[state]
        return self.children[state].get(character, 0)


def _is_valid_bpe_pair(scores: dict[str, float], left: str, right: str) -> bool:
    """Return whether BPE merging of ``left + right``, highest score first, reproduces both pieces."""
    symbols = list(left + right)
    get_score = scores.get
    neg_inf = -math.inf
    merge_scores = [get_score(a + b, neg_inf) for a, b in pairwise(symbols)]
    while merge_scores and (best_score := max(merge_scores)) > neg_inf:
        idx = merge_scores.index(best_score)
        symbols[idx] += symbols.pop(idx + 1)
        del merge_scores[idx]
        if idx:
            merge_scores[idx - 1] = get_score(symbols[idx - 1] + symbols[idx], neg_inf)
        if idx < len(merge_scores):
            merge_scores[idx] = get_score(symbols[idx] + symbols[idx + 1], neg_inf)
    return symbols == ([left, right] if left else [right])


class Segmenter:
    """Splits a text segment into pieces using Viterbi search."""

    def __init__(self, scores: dict[str, float], by_merging: bool) -> None:
        self._scores = scores
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._automaton = PieceAutomaton(list(scores))
        is_valid_pair = lru_cache(_PAIR_CACHE_SIZE)(partial(_is_valid_bpe_pair, scores))
        self._may_follow = is_valid_pair if by_merging else None

    def best_path(self, text: str) -> list[str]:
        """Return the pieces on the best path, which may include out-of-vocabulary characters.

        Ties are broken in favor of the longer final piece. In BPE mode only one piece can end a
        path at each position, so the search stops at the first valid match.
        """
        automaton = self._automaton
        scores = self._scores
        is_valid_pair = self._may_follow
        children = automaton.children
        pieces = automaton.piece
        output = automaton.output
        path_scores = [0.0]
        last_pieces = [""]
        state = 0
        neg_inf = -math.inf
        for character in text:
            state = children[state].get(character) or automaton.step(state, character)
            best_score, best_piece = neg_inf, character
            match = state if pieces[state] else output[state]
            while match:
                piece = pieces[match]
                start = -len(piece)
                if not is_valid_pair or is_valid_pair(last_pieces[start], piece):
                    if (score := path_scores[start] + scores[piece]) > best_score:
                        best_score, best_piece = score, piece
                    if is_valid_pair:
                        break
                match = output[match]
            if (
                not match
                and character not in scores
                and path_scores[-1] + self._unknown_score > best_score
            ):
                best_score = path_scores[-1] + self._unknown_score
                best_piece = character
            path_scores.append(best_score)
            last_pieces.append(best_piece)
        path, end = [], len(text)
        while end:
            path.append(last_pieces[end])
            end -= len(last_pieces[end])
        return path[::-1]


class PieceModel:
    """A pretrained unigram or BPE SentencePiece model loaded from a file.

    Its size depends only on the vocabulary, so it is broadcast. Models with user-defined or unused
    pieces are rejected because those need special handling. ``by_scores`` segments a BPE model by
    score alone. The result still decodes exactly, but the ids may differ from SentencePiece's.
    """

    def __init__(self, serialized_model: bytes, by_scores: bool = False) -> None:
        model = ModelProto.FromString(serialized_model)
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        piece_types = {piece.type for piece in model.pieces}
        if (
            trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or trainer.treat_whitespace_as_suffix
            or piece_types & {_Piece.USER_DEFINED, _Piece.UNUSED}
        ):
            raise ValueError(
                "only plain unigram and BPE models with leading spaces are supported"
            )
        self._content = serialized_model
        self._by_merging = trainer.model_type == TrainerSpec.BPE and not by_scores
        self._prefix = b" " if normalizer.add_dummy_prefix else b""
        self._rewrites = (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        )
        self._scores: dict[str, float] = {}
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        self._unknown_id = trainer.unk_id
        piece_bytes = [b""] * len(model.pieces)
        piece_bytes[self._unknown_id] = trainer.unk_surface.encode()
        for piece_id, piece in enumerate(model.pieces):
            if piece.type == _Piece.NORMAL:
                text = piece.piece.replace(_SPACE_MARKER, " ")
                self._scores[text], self._ids[text] = piece.score, piece_id
                piece_bytes[piece_id] = text.encode()
            elif piece.type == _Piece.BYTE:
                byte_value = int(piece.piece.strip("<>"), 16)
                self._byte_ids[byte_value], piece_bytes[piece_id] = piece_id, bytes(
                    [byte_value]
                )
        self._spellings = pa.array(piece_bytes, pa.large_binary())

    def __reduce__(self) -> tuple[type[PieceModel], tuple[bytes, bool]]:
        """Pickle only the model bytes and mode. Each worker builds its own automaton and caches."""
        return PieceModel, (self._content, not self._by_merging)

    @classmethod
    def load(
        cls, path: str | os.PathLike | None = None, by_scores: bool = False
    ) -> PieceModel:
        """Load a model file, defaulting to :data:`DEFAULT_MODEL` in ``$TOKENIZER_DIR``."""
        model_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        return cls(model_path.read_bytes(), by_scores)

    @cached_property
    def _never_adjacent(self) -> np.ndarray:
        """Lookup table flagging the byte bigrams that do not occur in any piece."""
        table = np.ones(2**16, bool)
        for piece in map(str.encode, self._scores):
            table[[first << 8 | second for first, second in zip(piece, piece[1:])]] = (
                False
            )
        return table

    @cached_property
    def _normalize(self) -> Callable[[bytes], bytes]:
        if not self._rewrites:
            return self._prefix.__add__
        processor = SentencePieceProcessor(model_proto=self._content)
        return (
            lambda text: processor.normalize(text.decode())
            .replace(_SPACE_MARKER, " ")
            .encode()
        )

    @cached_property
    def _encode_stretch(self) -> Callable[[str], bytes]:
        """A function that encodes a segment as packed token ids, with an LRU cache for short ones."""
        best_path = Segmenter(self._scores, self._by_merging).best_path
        ids = self._ids
        byte_ids = self._byte_ids
        unknown_id = self._unknown_id

        def encode_segment(segment: str) -> bytes:
            token_ids = array("i")
            for piece in best_path(segment):
                if piece in ids or not byte_ids:
                    token_ids.append(ids.get(piece, unknown_id))
                else:
                    token_ids.extend(
                        byte_ids[byte_value] for byte_value in piece.encode()
                    )
            return token_ids.tobytes()

        encode_cached = lru_cache(_SEGMENT_CACHE_SIZE)(encode_segment)
        return lambda text: (
            encode_cached(text)
            if len(text) <= _MAX_CACHED_LENGTH
            else encode_segment(text)
        )

    def encode(self, texts: TextBatch) -> pa.ListArray:
        """Return the token ids of each text.

        Every segmentation has a boundary between two characters that no piece spans. Texts are
        split there into roughly word-sized segments, and each distinct segment is encoded once.
        """
        texts = TextBatch(text and self._normalize(text) for text in texts.values)
        is_text = np.ones(len(texts.data), bool)
        is_text[texts.bounds[1:] - 1] = False
        byte_pairs = np.roll(texts.data, 1).astype(np.uint16) << 8 | texts.data
        segments = texts.tokens(
            is_text, texts.character_starts() & self._never_adjacent[byte_pairs]
        )
        codes, unique_segments = factorize(segments.values().view(pa.large_string()))
        packed_ids = list(
            map(self._encode_stretch, unique_segments.to_numpy(zero_copy_only=False))
        )
        sizes = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        encoded = to_list_array(
            np.frombuffer(b"".join(packed_ids), np.int32), sizes_to_offsets(sizes)
        ).take(codes)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[segments.bounds]
        if not self._byte_ids:
            # Collapse consecutive unknown characters within a text into one unknown piece.
            keep_mask = (ids != self._unknown_id) | (
                np.roll(ids, 1) != self._unknown_id
            )
            keep_mask[offsets[offsets < len(ids)]] = True
            ids = ids[keep_mask]
            offsets = sizes_to_offsets(keep_mask)[offsets]
        return to_list_array(ids, offsets)

    def decode(self, token_ids: pa.ListArray) -> list[bytes]:
        """Decode each list of token ids to bytes."""
        ids = token_ids.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown_id)
        sizes = token_ids.value_lengths().fill_null(0).to_numpy()
        piece_bytes = to_list_array(self._spellings.take(ids), sizes_to_offsets(sizes))
        joined = pc.binary_join(piece_bytes, pa.scalar(b"", pa.large_binary()))
        return [text.removeprefix(self._prefix) for text in joined.to_pylist()]


def encode(
    df: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row into ``token_ids``, ``n_tokens`` and ``round_trips`` (true if lossless).

    Texts are encoded without truncation or a shuffle, and duplicate rows are preserved. A null or
    empty text has no tokens. A literal U+2581 is encoded as bytes rather than treated as a space,
    so a model with byte fallback and no normalization round-trips every text exactly.
    Empty input yields no rows, and output columns replace ``keep`` columns with the same name.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def encode_batch(texts: TextBatch) -> Columns:
        token_ids = broadcast_model.value.encode(texts)
        decoded = broadcast_model.value.decode(token_ids)
        round_trips = [
            restored == (original or b"")
            for original, restored in zip(texts.values, decoded)
        ]
        return token_ids, token_ids.value_lengths(), round_trips

    schema = "token_ids array<int>, n_tokens long, round_trips boolean"
    return map_texts(df, text_col, encode_batch, schema, keep)


def decode(
    df: DataFrame,
    model: PieceModel,
    ids_col: str = "token_ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's token ids into a ``text`` column.

    A null or empty list decodes to an empty string, as do control pieces. Null or out-of-vocabulary
    ids decode as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    passthrough_cols = passthrough_columns(keep, ["text"])

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            *passthrough_arrays, token_ids = batch.columns
            decoded = broadcast_model.value.decode(token_ids)
            yield *passthrough_arrays, [
                text.decode(errors="replace") for text in decoded
            ]

    input_df = df.select(
        *passthrough_cols, column(ids_col).cast("array<long>").alias("text")
    )
    return map_batches(
        input_df,
        decode_batches,
        StructType(input_df.schema.fields[:-1]).add("text", "string"),
    )

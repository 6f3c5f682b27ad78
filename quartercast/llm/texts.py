"""Text batches stored in a single byte buffer, with tokens represented as offsets into it.

Using offsets lets the text operators avoid allocating a Python object per word.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quartercast.llm.arrays import sizes_to_offsets, combine_hashes, to_list_array

WHITE_SPACE = " \t\n\v\f\r"

# UTF-8 lead bytes of the symbol and punctuation blocks, mapped to the character length in bytes.
_PUNCTUATION_LEAD_BYTES = {0xC2: 2, 0xE2: 3}

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TextBatch:
    """Concatenated UTF-8 texts, each followed by a newline. Nulls are treated as empty texts."""

    def __init__(self, values: Iterable[bytes | None]) -> None:
        self.values = list(values)
        self.raw = b"".join((value or b"") + b"\n" for value in self.values)
        self.data = np.frombuffer(self.raw, np.uint8)
        self.bounds = sizes_to_offsets([len(value or b"") + 1 for value in self.values])

    def __len__(self) -> int:
        return len(self.values)

    def strings(self) -> list[str]:
        """Decode the texts to strings."""
        return [(value or b"").decode() for value in self.values]

    def lower_ascii(self) -> TextBatch:
        """Return a copy with only ASCII letters lowercased."""
        return TextBatch(value and value.lower() for value in self.values)

    def lower(self) -> TextBatch:
        """Return a copy with all Unicode letters lowercased."""
        lowered = pc.utf8_lower(
            pa.array(self.values, pa.large_binary()).view(pa.large_string())
        )
        return TextBatch(lowered.view(pa.large_binary()).to_pylist())

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes that match any of the given ASCII characters."""
        table = bytes(chr(code) in characters for code in range(256))
        return np.frombuffer(self.raw.translate(table), bool)

    def letters(self, also: str = "") -> np.ndarray:
        """Return a mask of letter bytes, including all non-ASCII except symbol and punctuation blocks."""
        mask = self.among(string.ascii_letters + also) | (self.data >= 0x80)
        for lead_byte, length in _PUNCTUATION_LEAD_BYTES.items():
            mask[
                np.flatnonzero(self.data == lead_byte)[:, None] + np.arange(length)
            ] = False
        return mask

    def character_starts(self) -> np.ndarray:
        """Return a mask of the bytes that start a UTF-8 character."""
        return (self.data & 0xC0) != 0x80

    def tokens(self, mask: np.ndarray, split_mask: np.ndarray | None = None) -> Tokens:
        """Tokenize into runs of masked bytes, also splitting before each byte in ``split_mask``."""
        continues_token = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[:-1], mask[1:], out=continues_token[1:-1])
        if split_mask is not None:
            continues_token[:-1] &= ~split_mask
        starts = np.flatnonzero(mask & ~continues_token[:-1])
        return Tokens(
            self.raw,
            starts,
            np.flatnonzero(mask & ~continues_token[1:]) + 1,
            self.bounds,
        )

    def words(self) -> Tokens:
        """Split the texts on ASCII whitespace."""
        return self.tokens(~self.among(WHITE_SPACE))


@dataclass(frozen=True)
class Spans:
    """Sorted, non-overlapping ranges of a byte buffer."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray

    @staticmethod
    def of(values: pa.Array) -> Spans:
        """Build spans from a string or binary array without nulls."""
        values = values.cast(pa.large_binary())
        offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())
        joined = pc.binary_join(
            to_list_array(values, [0, len(values)]), pa.scalar(b"", values.type)
        )
        return Spans(joined[0].as_py(), offsets[:-1], offsets[1:])

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, selection: np.ndarray) -> Self:
        return replace(self, starts=self.starts[selection], ends=self.ends[selection])

    def within(self, raw: bytes) -> Self:
        """Return spans with the same offsets over another buffer."""
        return replace(self, raw=raw)

    @cached_property
    def sizes(self) -> np.ndarray:
        """Each span's length in bytes."""
        return self.ends - self.starts

    def values(self) -> pa.LargeBinaryArray:
        """Return the bytes of each span."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.raw))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.raw)]
        with_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def prefixes(self, size: int = 8) -> np.ndarray:
        """Pack each span's first ``size`` bytes (at most eight) into an integer."""
        return self._octets[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.sizes, size)]

    def endings(self) -> np.ndarray:
        """Pack each span's last eight bytes into an integer that sorts by the reversed suffix."""
        sizes = np.minimum(self.sizes, 8)
        return self._octets[self.ends - sizes] << (64 - 8 * sizes).astype(np.uint64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents."""
        hashes = combine_hashes(self.prefixes(), self.endings(), self.sizes)
        long_indices = np.flatnonzero(self.sizes > 16)
        spans = zip(
            self.starts[long_indices].tolist(), self.ends[long_indices].tolist()
        )
        hashes[long_indices] = [
            xxhash.xxh3_64_intdigest(self.raw[start:end]) for start, end in spans
        ]
        return hashes

    @cached_property
    def _octets(self) -> np.ndarray:
        """An overlapping view of the buffer, with a little-endian uint64 at every byte offset."""
        return np.ndarray(len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=(1,))


@dataclass(frozen=True)
class Tokens(Spans):
    """Spans over a text batch, each mapped to its source text."""

    text_bounds: np.ndarray

    @cached_property
    def bounds(self) -> np.ndarray:
        """Token offsets per text: text ``i`` contains tokens ``bounds[i]:bounds[i + 1]``."""
        return np.searchsorted(self.starts, self.text_bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spaced(
        self, values: np.ndarray, pad_width: int, fill_value: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad per-token values around each text, returning the padded array and token positions.

        A window extending up to ``pad_width`` positions from a token never overlaps another text.
        """
        positions = np.arange(len(self)) + (self.owners + 1) * pad_width
        size = len(self) + (len(self.counts) + 1) * pad_width
        padded = np.full(size, fill_value, values.dtype)
        padded[positions] = values
        return padded, positions

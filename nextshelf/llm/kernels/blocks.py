"""Convert Arrow string columns to flat bytes, words and hashes without per-word Python objects."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextshelf.kernels.arrays import concat_ranges, start_offsets

# Bytes of text processed at a time. Derived arrays use tens of times as much memory.
BLOCK_BYTES = 2**21

# SplitMix64 constants: the state increment and the multipliers of the two mixing rounds.
STRIDE = 0x9E3779B97F4A7C15
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB


def iter_blocks(
    batches: Iterable, block_bytes: int = BLOCK_BYTES, column: str = "text"
) -> Iterator:
    """Split string arrays or record batches into blocks of about ``block_bytes`` each.

    Record batches are sized by ``column``. Texts are never split, so a long text can produce an
    oversized block.
    """
    for batch in batches:
        texts = batch[column] if isinstance(batch, pa.RecordBatch) else batch
        block_ids = (
            start_offsets(np.asarray(pc.binary_length(texts), np.int64)) // block_bytes
        )
        _, starts, sizes = np.unique(block_ids, return_index=True, return_counts=True)
        yield from (batch.slice(start, size) for start, size in zip(starts, sizes))


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their ``len(texts) + 1`` offsets."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. The inverse of ``to_flat_bytes``."""
    buffers = (
        pa.py_buffer(np.ascontiguousarray(a)) for a in (offsets.astype(np.int64), data)
    )
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where every input bit affects each output bit."""
    values = (values ^ (values >> 30)) * MIX_FIRST
    values = (values ^ (values >> 27)) * MIX_SECOND
    return values ^ (values >> 31)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive, possibly empty segments of ``values`` with the given ``lengths``."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    sums[lengths > 0] = np.add.reduceat(values, start_offsets(lengths)[lengths > 0])
    return sums


def read_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each start offset into a uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return windows[starts] << np.uint64(64 - 8 * np.minimum(lengths, 8))


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each non-empty byte range to 64 bits by summing the hashes of its eight-byte chunks."""

    def hash_chunks(starts: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        return mix64(
            read_uint64(data, starts, n_remaining)
            + n_remaining.astype(np.uint64) * STRIDE
        )

    n_extra_chunks = (ends - starts - 1) // 8
    range_ids = np.repeat(np.arange(len(starts)), n_extra_chunks)
    chunk_starts = starts[range_ids] + 8 * concat_ranges(
        np.ones_like(n_extra_chunks), n_extra_chunks
    )
    hashes = hash_chunks(starts, ends - starts)
    np.add.at(
        hashes, range_ids, hash_chunks(chunk_starts, ends[range_ids] - chunk_starts)
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """Word offsets and per-text word counts for a block of texts split on ASCII whitespace."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, offsets = to_flat_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        return cls(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))

    def window_hashes(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash per sliding window of ``width`` words, and each text's window count.

        Windows never cross text boundaries. With ``keep_short``, a text with at least one word but
        fewer than ``width`` counts as a single window.
        """
        counts = self.counts
        hashes = hash_byte_ranges(self.data, self.starts, self.ends)
        if keep_short:
            counts = np.where(counts > 0, np.maximum(counts, width), 0)
            word_hashes = hashes
            hashes = np.zeros(counts.sum(), np.uint64)
            hashes[concat_ranges(start_offsets(counts), self.counts)] = word_hashes
        hashed_width = 1
        while hashed_width < width:
            step = min(hashed_width, width - hashed_width)
            hashes = mix64(hashes[:-step] * STRIDE + hashes[step:])
            hashed_width = hashed_width + step
        n_windows = np.maximum(counts - width + 1, 0)
        return hashes[concat_ranges(start_offsets(counts), n_windows)], n_windows

    def as_strings(self) -> pa.Array:
        lengths = self.ends - self.starts
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        return from_flat_bytes(self.data[in_word], np.r_[0, np.cumsum(lengths)])

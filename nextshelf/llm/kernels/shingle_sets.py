"""Build sets of shingle hashes, bound their overlap with bitmaps, and compute it exactly."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextshelf.kernels.arrays import start_offsets
from nextshelf.limits import require_positive_int
from nextshelf.llm.kernels.blocks import Words, segment_sums

MIN_BITMAP_BITS, MAX_BITMAP_BITS = 64, 8192


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose shingle sets have a Jaccard index of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, or the whole text if it is shorter, ASCII
    lowercased and represented by a 64-bit hash. The threshold is compared as an exact fraction.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        require_positive_int(self.shingle_words, "shingle_words")
        if not 0 < self.threshold < 1:
            raise ValueError(
                f"threshold must lie between 0 and 1, got {self.threshold}"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def least_overlap(self, size):
        """Return the minimum number of shingles a set of this size must share with any match."""
        numer, denom = self.ratio
        return -(-size * numer // denom)

    def is_reached(self, overlap, total_size):
        """Return whether ``overlap`` meets the threshold for set sizes summing to ``total_size``."""
        numer, denom = self.ratio
        return overlap * denom >= (total_size - overlap) * numer

    def bands(self, sizes: np.ndarray) -> np.ndarray:
        """Return the band index for each set size.

        Bands are just wide enough that matching sets always fall in the same or adjacent bands.
        """
        numer, denom = self.ratio
        edges = [1]
        while edges[-1] <= sizes.max(initial=0):
            edges.append(edges[-1] * denom // numer + 1)
        return np.searchsorted(edges, sizes, side="right")

    def sets_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingles in one flat array, and the set sizes."""
        words = Words.of(pc.ascii_lower(texts))
        hashes, counts = words.window_hashes(self.shingle_words, keep_short=True)
        shingles = hashes.view(np.int64)
        starts = start_offsets(counts)[counts > 0]
        for text_shingles in np.split(shingles, starts):
            text_shingles.sort()
        is_first = np.diff(shingles, prepend=0) != 0
        is_first[starts] = True
        return shingles[is_first], segment_sums(is_first.astype(np.int64), counts)


def bitmap_of(shingles: np.ndarray) -> bytes:
    """Build the XOR bitmap signature of a shingle set.

    Each shingle flips one bit, so the Hamming distance between two bitmaps never exceeds the size
    of the sets' symmetric difference.
    """
    n_bits = min(max(2 << len(shingles).bit_length(), MIN_BITMAP_BITS), MAX_BITMAP_BITS)
    return np.packbits(
        np.bincount(shingles & (n_bits - 1), minlength=n_bits) & 1
    ).tobytes()


def find_candidate_pairs(
    similarity: JaccardSimilarity,
    bitmaps: np.ndarray,
    sizes: np.ndarray,
    components: np.ndarray,
    is_probe: np.ndarray,
) -> np.ndarray:
    """Return the (probe, member) index pairs in a tile that pass the bitmap filter.

    Pairs that are already in the same component are excluded.
    """
    bitmap_words = _fold_to_min_width(bitmaps)
    probes = np.flatnonzero(is_probe)[:, None]
    members = np.flatnonzero(~is_probe)
    hamming = np.zeros((len(probes), len(members)), np.int16)
    for word in bitmap_words.T:
        hamming += np.bitwise_count(word[probes] ^ word[members])
    total_size = sizes[probes] + sizes[members]
    max_overlap = np.minimum(
        (total_size - hamming) // 2, np.minimum(sizes[probes], sizes[members])
    )
    is_candidate = similarity.is_reached(max_overlap, total_size) & (
        components[probes] != components[members]
    )
    probe_indices, member_indices = np.nonzero(is_candidate)
    return np.stack([probes[probe_indices, 0], members[member_indices]], axis=1)


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted, non-empty arrays of distinct values."""
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )


def _fold_to_min_width(bitmaps: np.ndarray) -> np.ndarray:
    """XOR-fold all bitmaps to the narrowest width and return them as rows of 64-bit words.

    XORing the two halves of a bitmap gives the same set's bitmap at half the width.
    """
    n_bytes = min(map(len, bitmaps))

    def xor_fold(bitmap: bytes) -> bytes:
        return np.bitwise_xor.reduce(
            np.frombuffer(bitmap, np.uint8).reshape(-1, n_bytes)
        ).tobytes()

    buffer = b"".join(
        bitmap if len(bitmap) == n_bytes else xor_fold(bitmap) for bitmap in bitmaps
    )
    return np.frombuffer(buffer, np.uint64).reshape(len(bitmaps), -1)

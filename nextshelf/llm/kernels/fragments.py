"""Split texts into fragments and cache the result for each distinct fragment.

Tokenizers process the two sides of certain boundaries, such as the start of a word, independently.
Splitting at those boundaries yields fragments that mostly repeat, so they are worth caching.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextshelf.llm.kernels.blocks import (
    to_flat_bytes,
    hash_byte_ranges,
    from_flat_bytes,
)

# Above this size, the newer half of the cache is evicted; the older half has the frequent fragments.
MEMO_BYTES = 32 * 2**20


class FragmentCache:
    """Apply ``encode_fn``, which maps a fragment to a list of integers, to texts with caching.

    ``can_split[a, b]`` indicates whether a text can be split between bytes ``a`` and ``b``.
    """

    def __init__(self, can_split: np.ndarray, encode_fn: Callable[[str], list[int]]):
        self._may_cut = can_split.ravel()
        self._work = encode_fn
        self._sorted_hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int32)
        self._fragments = pa.array([], pa.string())
        self._results = pa.array([], pa.list_(pa.int32()))

    def apply(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return the results for all fragments in order, and each text's offset into them."""
        data, offsets = to_flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = from_flat_bytes(data, boundaries).dictionary_encode()
        results = self._results_of(fragments.dictionary.cast(pa.string()))
        return results.take(fragments.indices), np.searchsorted(boundaries, offsets)

    def _results_of(self, fragments: pa.Array) -> pa.ListArray:
        """Return the results for distinct ``fragments``, computing and storing any cache misses.

        Fragments are looked up by hash and then compared by value, so a collision only costs time.
        """
        data, offsets = to_flat_bytes(fragments)
        hashes = hash_byte_ranges(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        slots = np.empty_like(order)
        cache_indices = np.zeros_like(order)
        slots[order] = np.searchsorted(self._sorted_hashes, hashes[order])
        misses = order
        if len(self._places):
            cache_indices = self._places.take(slots, mode="clip")
            misses = order[
                np.asarray(
                    pc.not_equal(self._fragments.take(cache_indices), fragments)
                )[order]
            ]
        cache_indices[misses] = len(self._places) + np.arange(len(misses))

        new_fragments = fragments.take(misses)
        new_results = pa.array(
            list(map(self._work, np.asarray(new_fragments))), self._results.type
        )
        self._fragments = pa.concat_arrays([self._fragments, new_fragments])
        self._results = pa.concat_arrays([self._results, new_results])
        self._sorted_hashes = np.insert(
            self._sorted_hashes, slots[misses], hashes[misses]
        )
        self._places = np.insert(self._places, slots[misses], cache_indices[misses])
        results = self._results.take(cache_indices)
        self._forget_if_full()
        # The Arrow memory pool cannot reuse the smaller buffers freed as the cache grows.
        pa.default_memory_pool().release_unused()
        return results

    def _forget_if_full(self) -> None:
        cache_arrays = self._sorted_hashes, self._places, self._fragments, self._results
        if sum(array.nbytes for array in cache_arrays) > MEMO_BYTES:
            n_keep = len(self._places) // 2
            keep_mask = self._places < n_keep
            self._sorted_hashes, self._places = (
                self._sorted_hashes[keep_mask],
                self._places[keep_mask],
            )
            self._fragments, self._results = (
                self._fragments[:n_keep],
                self._results[:n_keep],
            )

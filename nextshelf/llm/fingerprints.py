"""Find the document parts that share 64-bit fingerprints.

There is about one fingerprint per word, so one row per fingerprint would make the shuffle many
times larger than the corpus. They are shuffled as compressed columns instead, with one packet per
text block and hash bucket. Each block is deduplicated before the shuffle, so even a fingerprint
that occurs in a third of the corpus reaches its bucket only once per block. When there are so many
buckets that packets would be nearly empty, partitioning runs in multiple rounds, each with a
bounded fan-out.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from nextshelf.llm.kernels.blocks import iter_blocks
from nextshelf.operators.joins import repartition_by_group_id

# Maps a block of texts to parallel arrays of fingerprints, row indices and part indices.
Fingerprinter = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]

BYTES_PER_WORD = 6
BUCKET_ENTRIES = 1_000_000
MIN_BUCKETS, MAX_FAN_OUT = 256, 2_048
PACKED_BLOCK_BYTES = 2**22

ENTRY = ("fingerprint", "key", "part")
LINK = ("key", "part", "earlier_key", "earlier_part", "n_shared", "n_first")
PACKET = "bucket int, are_links boolean, packet binary"


def link_shared_fingerprints(
    texts: DataFrame, fingerprinter: Fingerprinter, n_bytes: int
) -> DataFrame:
    """Link each repeat of a fingerprint to an earlier occurrence, ordered by ``key`` and ``part``.

    ``texts`` has ``key`` and ``text`` columns and totals about ``n_bytes``. For each link,
    ``n_shared`` counts the fingerprints that produced it, and ``n_first`` is an upper bound on how
    many of them first occur in the earlier part. The same pair of parts may appear in multiple
    rows. Occurrences are chained, so at most two occurrences of a fingerprint link back to any one
    part.
    """
    n_buckets = max(MIN_BUCKETS, n_bytes // (BYTES_PER_WORD * BUCKET_ENTRIES))
    n_rounds = math.ceil(math.log(n_buckets, MAX_FAN_OUT))
    fan_out = math.ceil(n_buckets ** (1 / n_rounds))

    def build_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, PACKED_BLOCK_BYTES):
            fingerprints, row_indices, parts = fingerprinter(block["text"])
            keys = block["key"].to_numpy()
            entries = np.stack([fingerprints.view(np.int64), keys[row_indices], parts])
            links, is_first = _link_duplicates(entries)
            yield _encode_packets(
                entries.compress(is_first, axis=1), fan_out, are_links=False
            )
            yield _encode_packets(links, fan_out, are_links=True)

    def link_bucket(packets: pa.Table) -> pa.Table:
        cross_block_links, _ = _link_duplicates(
            _decode_packets(packets, are_links=False)
        )
        return pa.table(
            list(
                np.hstack([cross_block_links, _decode_packets(packets, are_links=True)])
            ),
            LINK,
        )

    # Sort so that a retried task produces the same blocks, and therefore the same packets.
    packets = (
        texts.select("key", "text")
        .sortWithinPartitions("key")
        .mapInArrow(build_packets, PACKET)
    )
    for round_index in range(1, n_rounds):
        packets = _rebucket_packets(packets, fan_out ** (round_index + 1))
    buckets = repartition_by_group_id(packets, "bucket", fan_out**n_rounds).groupBy(
        "bucket"
    )
    return buckets.applyInArrow(link_bucket, ", ".join(f"{name} long" for name in LINK))


def _rebucket_packets(packets: DataFrame, n_buckets: int) -> DataFrame:
    """Redistribute the packets' rows into ``n_buckets`` finer buckets.

    Adaptive query execution splits each of the few, large input buckets across many tasks.
    """

    def rebucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, PACKED_BLOCK_BYTES, "packet"):
            for are_links in (False, True):
                yield _encode_packets(
                    _decode_packets(block, are_links), n_buckets, are_links
                )

    rebalanced = packets.hint("rebalance", "bucket").sortWithinPartitions("bucket")
    return rebalanced.mapInArrow(rebucket, PACKET)


def _link_duplicates(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the links among ``entries`` and a mask of each fingerprint's first occurrence."""
    order = np.argsort(entries[0])
    ties = np.flatnonzero(np.diff(entries[0, order]) == 0)
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order[ties]] = is_duplicate[order[ties + 1]] = True
    duplicates = np.flatnonzero(is_duplicate)
    duplicates = duplicates[np.lexsort(entries[::-1, duplicates])]

    pair_starts = np.flatnonzero(np.diff(entries[0, duplicates]) == 0)
    earlier = duplicates[pair_starts]
    later = duplicates[pair_starts + 1]
    is_first = np.ones(len(order), bool)
    is_first[later] = False
    links = [
        *entries[1:, later],
        *entries[1:, earlier],
        np.ones_like(later),
        1 * is_first[earlier],
    ]
    totals = pa.table(links, LINK).group_by(LINK[:4], use_threads=False)
    totals = totals.aggregate([(name, "sum") for name in LINK[4:]])
    return np.stack([column.to_numpy() for column in totals.columns]), is_first


def _encode_packets(
    columns: np.ndarray, n_buckets: int, are_links: bool
) -> pa.RecordBatch:
    """Partition rows into buckets by their first column and compress each bucket into a packet.

    Delta encoding followed by a byte shuffle leaves mostly zeros, which compress well.
    """
    buckets = (columns[0].view(np.uint64) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    columns = columns.take(order, axis=1)
    deltas = np.diff(columns, prepend=0)
    deltas[:, starts] = columns[:, starts]
    byte_planes = (
        deltas.view(np.uint8).reshape(*columns.shape, 8).transpose(0, 2, 1).copy()
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    packets = [
        compress(chunk.tobytes()) for chunk in np.split(byte_planes, starts, axis=2)[1:]
    ]
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]].astype(np.int32),
            "are_links": np.full(len(starts), are_links),
            "packet": pa.array(packets, pa.binary()),
        }
    )


def _decode_packets(packets: pa.Table | pa.RecordBatch, are_links: bool) -> np.ndarray:
    n_columns = len(LINK if are_links else ENTRY)
    selected = packets["packet"].filter(np.asarray(packets["are_links"]) == are_links)
    decompressor = zstandard.ZstdDecompressor()
    chunks = [np.zeros((n_columns, 0), np.int64)]
    for packet in selected.to_pylist():
        byte_planes = np.frombuffer(decompressor.decompress(packet), np.uint8).reshape(
            n_columns, 8, -1
        )
        deltas = np.ascontiguousarray(byte_planes.transpose(0, 2, 1)).view(np.int64)
        chunks.append(deltas.reshape(n_columns, -1).cumsum(axis=1))
    return np.hstack(chunks)

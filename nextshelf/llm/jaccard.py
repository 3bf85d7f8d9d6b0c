"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

Sets are compared within tiles, each covering one size band. The Hamming distance between two
bitmaps gives an upper bound on the sets' overlap (Sandes et al., "Bitmap Filter", 2020), and only
the pairs that pass this filter have their sorted arrays intersected. Size bands alone would still
require quadratic work, so three lossless steps keep the tiles small:

- Prefiltering: a text is skipped if it shares too few of its smallest shingle hashes with the rest
  of the corpus.
- Deduplication: identical sets are processed once, however many documents have them.
- Prefix filtering: each band is partitioned by shingle. A set is assigned to the tiles of just
  enough of its rarest shingles that any matching set must be in one of them.
"""

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.draws import hash_bucket
from nextshelf.kernels.arrays import (
    concat_ranges,
    group_row_indices,
    start_offsets,
    to_lists,
)
from nextshelf.limits import Limit, task_count
from nextshelf.llm.documents import KeyedCorpus
from nextshelf.llm.fingerprints import link_shared_fingerprints
from nextshelf.llm.kernels.blocks import iter_blocks
from nextshelf.llm.kernels.shingle_sets import (
    JaccardSimilarity,
    bitmap_of,
    intersection_size,
    find_candidate_pairs,
)
from nextshelf.operators.graph import contract_to_stars
from nextshelf.operators.joins import (
    broadcast_if_under_row_limit,
    cogroup_by_keys,
    lookup_join,
    disable_broadcast,
)
from nextshelf.sources.scratch import ScratchTable, materialize, prompt_shuffle_cleanup

# Number of sets per side of a tile. Larger tiles are split into a grid of blocks of this size.
TILE_SETS = Limit("spark.nextshelf.tileSets", 256)

# Target sizes per UDF call: tile members to compare, and shingles to load for exact intersections.
LOT_ROWS = 20_000
CELL_SHINGLES = 4_000_000

# Shingles in at most this many sets are treated as equally rare, to avoid joining their counts.
RARE_UP_TO = 8

DESCRIBED = (
    "key long, doc_id long, size long, band long, "
    "digest binary, bitmap binary, shingles array<long>"
)


class JaccardJoin:
    """Find the near-duplicate pairs in ``docs`` and the connected components they form.

    Null and empty texts have no shingles and never match; long texts are not truncated. The
    threshold is inclusive. Duplicate rows each get a result row. Rows with a null id are matched
    like any other and sort last. Other columns are ignored, and empty input gives empty results.
    """

    def __init__(
        self, docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
    ):
        self._spark = docs.sparkSession
        self._similarity = similarity
        with prompt_shuffle_cleanup(self._spark):
            self._corpus = KeyedCorpus.of(docs)
            self._described = _build_shingle_sets(self._corpus, similarity)
            self._sets = _distinct_sets(self._described)
            self._arrays = self._shingles_of_sets()
            prefixes = _build_prefixes(self._arrays, similarity)
            self._members = _assign_tiles(prefixes, self._sets, similarity)

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

        ``component_id`` is the smallest id in the document's connected component, including its
        own. It is null only if every id in the component is null.
        """
        labeled_docs = self._documents_with(self._groups)
        component_id = F.coalesce("component_id", "doc_id").alias("component_id")
        return labeled_docs.select(
            "doc_id", F.col("size").alias("n_shingles"), component_id
        )

    def one_per_component(self) -> DataFrame:
        """Deduplicate by keeping only the first row of each component, with columns unchanged."""
        corpus = self._corpus
        labeled_docs = self._described.join(self._by_set(self._groups), "digest")
        duplicates = ScratchTable(
            labeled_docs.filter("key != component").select(
                F.col("key").alias(corpus.key)
            )
        )
        deduped = corpus.rows.join(
            broadcast_if_under_row_limit(duplicates.rows, duplicates.count),
            corpus.key,
            "left_anti",
        )
        return (
            deduped.dropDuplicates([corpus.key]) if corpus.has_repeats else deduped
        ).drop(corpus.key)

    def classes(self) -> DataFrame:
        """Return each ``doc_id`` with its ``class_id``, the smallest id with the same shingles."""
        class_ids = self._sets.rows.select("digest", F.col("doc_id").alias("class_id"))
        labeled_docs = self._documents_with(class_ids)
        return labeled_docs.select(
            "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
        )

    def links(self) -> DataFrame:
        """Return every matching pair of ``classes`` as ``low_id``, ``high_id`` and ``jaccard``.

        Unlike ``components``, the output is quadratic in the size of a near-duplicate cluster.
        """
        members = self._members.rows.withColumn("component", F.col("set_id"))
        links = self._linked(members.filter("is_host"), members).rows
        for side in ("low", "high"):
            doc_ids = self._sets.rows.select("set_id", "doc_id").toDF(
                side, f"{side}_id"
            )
            links = lookup_join(links, self._by_set(doc_ids), side)
        return links.select("low_id", "high_id", "jaccard")

    @cached_property
    def _groups(self) -> DataFrame:
        """Map each set's ``digest`` to the key and id of the first document in its component.

        Each tile's pivot, the set with the highest ``typicality``, is compared with the other
        members first. This connects a near-duplicate cluster in linear time, so only the sets
        outside the cluster remain to be compared.
        """
        with prompt_shuffle_cleanup(self._spark):
            singletons = self._members.rows.withColumn("component", F.col("set_id"))
            pivot_links = self._linked(singletons.filter("is_pivot"), singletons).rows
            stars = contract_to_stars(pivot_links.select("high", "low"))

            members = self._with_component(self._members.rows, stars)
            remaining_links = self._linked(_remaining_probes(members), members)
            if remaining_links.count:
                stars = contract_to_stars(
                    stars.unionByName(remaining_links.rows.select("high", "low"))
                )

            sets = self._with_component(
                self._sets.rows.select("digest", "set_id"), stars
            )
            doc_ids = self._sets.rows.select("set_id", "doc_id").toDF(
                "component", "component_id"
            )
            return ScratchTable(
                lookup_join(sets, self._by_set(doc_ids), "component").drop("set_id")
            ).rows

    def _by_set(self, table: DataFrame) -> DataFrame:
        return broadcast_if_under_row_limit(table, self._sets.count)

    def _documents_with(self, digest_lookup: DataFrame) -> DataFrame:
        """Add the columns of ``digest_lookup`` to each document, joining on ``digest``.

        Documents pruned by the prefilter bypass the join, as their null digests would be a hot key.
        """
        joined = self._described.join(self._by_set(digest_lookup), "digest")
        unmatched = self._described.filter(F.isnull("digest"))
        return joined.unionByName(unmatched, allowMissingColumns=True)

    def _shingles_of_sets(self) -> DataFrame:
        arrays = self._described.select(
            F.col("key").alias("set_id"), "size", "shingles"
        )
        arrays = arrays.join(
            self._by_set(self._sets.rows.select("set_id")), "set_id", "left_semi"
        )
        return arrays.distinct() if self._corpus.has_repeats else arrays

    def _with_component(self, df: DataFrame, stars: DataFrame) -> DataFrame:
        roots = self._by_set(stars.select(F.col("high").alias("set_id"), "low"))
        joined = lookup_join(df, roots, "set_id", "left")
        return joined.withColumn("component", F.coalesce("low", "set_id")).drop("low")

    def _linked(self, probes: DataFrame, members: DataFrame) -> ScratchTable:
        candidates = _bound_by_bitmaps(
            probes, members, self._members.measures["load"], self._similarity
        )
        n_shingles = self._sets.measures["n_shingles"]
        return ScratchTable(
            _verify_candidates(candidates, self._arrays, n_shingles, self._similarity)
        )


def _screening_margin(size):
    """Return how many shingles a set emits for prefiltering beyond the number a match may lack."""
    return -(-size // 4)


def _build_shingle_sets(
    corpus: KeyedCorpus, similarity: JaccardSimilarity
) -> DataFrame:
    """Compute each document's set ``size``, plus the set itself if it passes the prefilter.

    The smallest hashes that two matching sets share are among the smallest hashes of each. A set
    therefore has no match unless enough of its smallest hashes are also among another's smallest.
    """

    def get_smallest_shingles(
        texts: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shingles, sizes = similarity.sets_of(texts)
        n_emitted = np.minimum(
            sizes, sizes - similarity.least_overlap(sizes) + _screening_margin(sizes)
        )
        rows = np.repeat(np.arange(len(sizes)), n_emitted)
        return (
            shingles[concat_ranges(start_offsets(sizes), n_emitted)],
            rows,
            np.zeros_like(rows),
        )

    def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            shingles, sizes = similarity.sets_of(block["text"])
            min_shared = _screening_margin(similarity.least_overlap(sizes))
            is_candidate = (block["n_shared"].to_numpy() >= min_shared) & (sizes > 0)
            shingles = shingles[np.repeat(is_candidate, sizes)]
            lengths = sizes * is_candidate
            sets = np.split(shingles, start_offsets(lengths)[1:])
            digests = [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets]
            bitmaps = [bitmap_of(s) if len(s) else None for s in sets]
            yield pa.record_batch(
                {
                    "key": block["key"],
                    "doc_id": block["doc_id"].cast(pa.int64()),
                    "size": sizes,
                    "band": similarity.bands(sizes),
                    "digest": pa.array(digests, pa.binary()),
                    "bitmap": pa.array(bitmaps, pa.binary()),
                    "shingles": to_lists(shingles, lengths),
                }
            )

    links = link_shared_fingerprints(
        corpus.texts, get_smallest_shingles, corpus.n_bytes
    )
    endpoints = links.select(
        F.stack(F.lit(2), "key", "n_shared", "earlier_key", "n_first")
    )
    shared_counts = ScratchTable(
        endpoints.toDF("key", "n").groupBy("key").agg(F.sum("n").alias("n_shared"))
    )
    texts = corpus.texts.join(
        broadcast_if_under_row_limit(shared_counts.rows, shared_counts.count),
        "key",
        "left",
    )
    return ScratchTable(
        texts.fillna({"n_shared": 0}).mapInArrow(build_sets, DESCRIBED)
    ).rows


def _distinct_sets(doc_sets: DataFrame) -> ScratchTable:
    sets = (
        doc_sets.filter(F.isnotnull("digest"))
        .groupBy("digest", "size", "band", "bitmap")
        .agg(F.min("key").alias("set_id"), F.min("doc_id").alias("doc_id"))
    )
    return ScratchTable(sets, n_shingles=F.coalesce(F.sum("size"), F.lit(0)))


def _build_prefixes(
    shingle_sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Compute each set's ``prefix`` and ``typicality``.

    The prefix holds the set's rarest shingles, one more than a matching set may lack, and
    ``typicality`` is their mean frequency. Batches are trimmed to the prefix before the shuffle.
    """

    def trim_to_prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_ids, lengths, counts, shingles = (
                column.to_numpy() for column in batch.columns
            )
            order = np.lexsort((shingles, counts, set_ids))
            ranks = np.arange(len(order)) - np.searchsorted(
                set_ids[order], set_ids[order]
            )
            yield batch.take(order[ranks < lengths[order]])

    numer, denom = similarity.ratio
    prefix_length = (
        (F.floor(F.col("size") * (denom - numer) / denom) + 1)
        .cast("int")
        .alias("length")
    )
    exploded = shingle_sets.select(
        "set_id", prefix_length, F.explode("shingles").alias("shingle")
    )
    frequent = ScratchTable(
        exploded.groupBy("shingle").count().filter(F.col("count") > RARE_UP_TO)
    )
    with_counts = lookup_join(
        exploded,
        broadcast_if_under_row_limit(frequent.rows, frequent.count),
        "shingle",
        "left",
    )
    with_counts = with_counts.fillna({"count": 0}).select(
        "set_id", "length", "count", "shingle"
    )

    rarest = F.slice(
        F.sort_array(F.collect_list(F.struct("count", "shingle"))), 1, F.col("length")
    )
    grouped = with_counts.mapInArrow(trim_to_prefix, with_counts.schema).groupBy(
        "set_id", "length"
    )
    total_frequency = F.aggregate(
        "rarest.count", F.lit(0.0), lambda acc, count: acc + count
    )
    prefixes = grouped.agg(rarest.alias("rarest")).select(
        "set_id", "rarest.shingle", total_frequency / F.col("length")
    )
    return materialize(prefixes.toDF("set_id", "prefix", "typicality"))


def _assign_tiles(
    prefixes: DataFrame, sets: ScratchTable, similarity: JaccardSimilarity
) -> ScratchTable:
    """Assign each set, with its bitmap, to tiles in its own size band and the band below.

    Each shingle is replaced by ``holders``, a hash of the sets whose prefixes contain it. This
    merges the many shingles that would otherwise group the same few near-duplicates.

    The smaller of two matching sets can have only about half as many unshared shingles, so the pair
    always shares a tile where the smaller set has ``is_host``: a tile in its own band, for a
    shingle from the first half of its prefix.
    """
    exploded = prefixes.select(
        "set_id", F.posexplode("prefix").alias("place", "shingle")
    )
    posting_hashes = exploded.groupBy("shingle").agg(
        F.bit_xor(F.xxhash64("set_id")).alias("holders")
    )
    shared_postings = (
        lookup_join(exploded, posting_hashes, "shingle")
        .filter(F.col("holders") != F.xxhash64("set_id"))
        .groupBy("set_id", "holders")
        .agg(F.min("place").alias("place"))
    )
    numer, denom = similarity.ratio
    in_index_prefix = F.col("place").cast("long") * (denom + numer) <= F.col("size") * (
        denom - numer
    )
    tile_ids = F.array(
        *(F.xxhash64("holders", F.col("band") - offset) for offset in (0, 1))
    )
    assignments = materialize(
        lookup_join(shared_postings, sets.rows.join(prefixes, "set_id"), "set_id")
        .select("*", F.posexplode(tile_ids).alias("lower", "tile"))
        .withColumn("is_host", in_index_prefix & (F.col("lower") == 0))
        .select("tile", "set_id", "size", "bitmap", "is_host", "typicality")
    )

    tile_stats = assignments.groupBy("tile").agg(
        F.ceil(F.count("*") / TILE_SETS.of(assignments.sparkSession)).alias("n_blocks"),
        F.max(F.struct("typicality", "set_id")).set_id.alias("pivot"),
        ((F.count("*") > 1) & F.bool_or("is_host")).alias("is_needed"),
    )
    is_pivot = (F.col("set_id") == F.col("pivot")).alias("is_pivot")
    members = lookup_join(assignments, tile_stats.filter("is_needed"), "tile")
    members = members.select(
        "tile", "n_blocks", "set_id", "size", "bitmap", "is_host", is_pivot
    )
    return ScratchTable(members, load=F.coalesce(F.sum("n_blocks"), F.lit(0)))


def _remaining_probes(members: DataFrame) -> DataFrame:
    """Select the probes needed to find the links that the pivot pass missed.

    Every missing link involves a set with ``is_host`` and a set outside the tile's largest
    component, so probing either group is enough. Each tile uses the smaller one.
    """
    component_counts = members.groupBy("tile", "component").agg(
        F.count("*").alias("n_sets"), F.count_if("is_host").alias("n_hosts")
    )
    tile_stats = component_counts.groupBy("tile").agg(
        F.max(F.struct("n_sets", "component")).component.alias("largest"),
        (F.sum("n_hosts") < F.sum("n_sets") - F.max("n_sets")).alias("by_hosts"),
    )
    is_outside_largest = F.col("component") != F.col("largest")
    is_probe = F.when(F.col("by_hosts"), F.col("is_host")).otherwise(is_outside_largest)
    return (
        lookup_join(members, tile_stats, "tile")
        .filter(is_probe)
        .select(*members.columns)
    )


def _bound_by_bitmaps(
    probes: DataFrame, members: DataFrame, load: int, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the distinct candidate pairs (``low``, ``high``) that pass the bitmap filter.

    Each probe is compared with the members of its tile.
    """

    def filter_pairs(batch: pa.Table) -> pa.Table:
        set_ids, *columns = (
            batch[name].to_numpy()
            for name in ("set_id", "bitmap", "size", "component", "is_probe")
        )
        pairs_per_cell = [
            rows[
                find_candidate_pairs(similarity, *(column[rows] for column in columns))
            ]
            for rows in group_row_indices(batch["square"])
        ]
        pairs = np.concatenate(pairs_per_cell)
        low, high = np.sort(set_ids[pairs]).T
        return pa.table(
            {
                "low": low,
                "high": high,
                "total": batch["size"].to_numpy()[pairs].sum(axis=1),
            }
        )

    block_id = hash_bucket("set_id", F.col("n_blocks"))
    probes = probes.withColumn("row", block_id)
    all_block_ids = F.explode(F.sequence(F.lit(0), F.col("n_blocks").cast("int") - 1))
    probe_side = probes.withColumn("column", all_block_ids).withColumn(
        "is_probe", F.lit(True)
    )
    member_side = lookup_join(members, probes.select("tile", "row").distinct(), "tile")
    member_side = member_side.withColumns(
        {"column": block_id, "is_probe": F.lit(False)}
    )
    cells = probe_side.unionByName(member_side).withColumn(
        "square", F.xxhash64("tile", "row", "column")
    )
    n_batches = max(task_count(members.sparkSession), 2 * load // LOT_ROWS)
    batches = cells.withColumn("lot", hash_bucket("square", n_batches)).groupBy("lot")
    return batches.applyInArrow(
        filter_pairs, "low long, high long, total long"
    ).distinct()


def _verify_candidates(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    n_shingles: int,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their exact ``jaccard`` index.

    Pairs are partitioned into a grid of cells by their two set ids, and each set is shuffled once
    to every cell that needs it. A set is therefore replicated to at most one row and one column of
    the grid, however many pairs it appears in.
    """

    def verify_cell(pairs: pa.Table, cell_sets: pa.Table) -> pa.Table:
        arrays = (shingles.values.to_numpy() for shingles in cell_sets["shingles"])
        sets_by_id = dict(zip(cell_sets["set_id"].to_pylist(), arrays))
        id_pairs = zip(pairs["low"].to_pylist(), pairs["high"].to_pylist())
        overlap = np.array(
            [
                intersection_size(sets_by_id[low], sets_by_id[high])
                for low, high in id_pairs
            ],
            np.int64,
        )
        total_size = pairs["total"].to_numpy()
        scored_pairs = pairs.select(["low", "high"]).append_column(
            "jaccard", [overlap / (total_size - overlap)]
        )
        return scored_pairs.filter(similarity.is_reached(overlap, total_size))

    pairs = ScratchTable(candidates, n_shingles=F.coalesce(F.sum("total"), F.lit(0)))
    size_for_pairs = math.isqrt(pairs.measures["n_shingles"] // CELL_SHINGLES)
    size_for_sets = 2 * n_shingles // CELL_SHINGLES
    grid_size = 1 + max(
        min(size_for_pairs, size_for_sets),
        math.isqrt(task_count(candidates.sparkSession)),
    )
    cell_pairs = pairs.rows.withColumn(
        "cell",
        F.xxhash64(hash_bucket("low", grid_size), hash_bucket("high", grid_size)),
    )
    cell_set_ids = cell_pairs.select(
        "cell", F.explode(F.array("low", "high")).alias("set_id")
    ).distinct()
    cell_sets = disable_broadcast(shingle_sets).join(
        broadcast_if_under_row_limit(cell_set_ids, 2 * pairs.count), "set_id"
    )
    cells = cogroup_by_keys(cell_pairs, cell_sets, ["cell"])
    return cells.applyInArrow(verify_cell, "low long, high long, jaccard double")

"""Solve for one side's factor vectors while holding the other side fixed (an ALS half-step).

MLlib only fits from a random initialisation. Folding in new users, warm-starting from saved vectors
and streaming updates all need this single step instead.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.draws import hash_bucket
from nextshelf.kernels import ridge
from nextshelf.kernels.arrays import from_matrix, serialize_batches, to_matrix
from nextshelf.limits import GROUP_ROWS, task_count
from nextshelf.model import FactorModel, Vectors
from nextshelf.operators.dictionaries import extend_dictionary
from nextshelf.operators.interactions import filter_rated
from nextshelf.operators.joins import (
    broadcast_if_under_row_limit,
    repartition_by_group_id,
    cogroup_by_keys,
    find_hot_keys,
    lookup_join,
)
from nextshelf.operators.packing import (
    PACKED_COLUMN,
    PackedVectors,
    pack_blocks,
    map_blocks_with_shards,
    write_vectors,
)
from nextshelf.operators.vectors import filter_known_ids, filter_unknown_ids
from nextshelf.sources.scratch import ScratchFolder, ScratchTable

DEFAULT_REG = 0.05
MIN_BLOCK_PAIRS = 60_000
GROUPS_PER_SHARD = 64
PARTNER_KEY = {"user_id": "book_id", "book_id": "user_id"}
SOLUTION_COLUMNS = "n_ratings bigint, features array<double>, squared_error double"

# Maps a group of ids, their rating counts and their moments to named output columns.
SolutionFinalizer = Callable[[pa.Array, np.ndarray, np.ndarray], dict]
# Maps all such groups in a task to its output record batches.
MomentsHandler = Callable[[ridge.Moments], Iterator[pa.RecordBatch]]


def to_rating_sums(df: DataFrame) -> DataFrame:
    """Convert ratings to additive statistics: count ``n``, sum ``total`` and sum of ``squares``."""
    rating = F.col("rating").cast("double")
    return filter_rated(df).select(
        "user_id",
        "book_id",
        F.lit(1).cast("long").alias("n"),
        rating.alias("total"),
        (rating * rating).alias("squares"),
    )


def aggregate_by_pair(rating_sums: DataFrame) -> DataFrame:
    """Aggregate rating sums per pair, so duplicates are shuffled and solved only once."""
    aggregates = (F.sum(name).alias(name) for name in ("n", "total", "squares"))
    return rating_sums.groupBy("user_id", "book_id").agg(*aggregates)


def materialize_rating_sums(df: DataFrame) -> ScratchTable:
    """Materialize and count the per-pair rating sums used as ``RidgeSolver`` input."""
    return ScratchTable(aggregate_by_pair(to_rating_sums(df)))


class _Blocks:
    """Pairs partitioned into bounded-size blocks, with the partner ids that each block needs."""

    def __init__(self, pairs: DataFrame, n_pairs: int, partition_key: Column):
        spark = pairs.sparkSession
        parallelism = min(task_count(spark), math.ceil(n_pairs / MIN_BLOCK_PAIRS))
        self._n_blocks = max(1, parallelism, math.ceil(n_pairs / GROUP_ROWS.of(spark)))
        bucketed = pairs.withColumn("block", hash_bucket(partition_key, self._n_blocks))
        self.pairs = repartition_by_group_id(
            bucketed, "block", self._n_blocks
        ).sortWithinPartitions("block")
        self.wanted = (
            self.pairs.select("block", "partner")
            .distinct()
            .sortWithinPartitions("block")
        )
        self.tables = [self.pairs, self.wanted]

    def summarise(
        self, fixed_vectors: Vectors, finalizer: SolutionFinalizer, schema: str
    ) -> DataFrame:
        rank = fixed_vectors.rank

        def process_block(pairs: pa.Table, vectors: pa.Table) -> pa.Table:
            groups = ridge.moments_by_id(pairs, vectors, rank)
            return pa.concat_tables(
                pa.table(finalizer(*group)) for group in groups
            ).combine_chunks()

        vectors = self.wanted.join(
            fixed_vectors.for_join("vector", "partner"), "partner"
        )
        if not fixed_vectors.is_small:
            vectors = repartition_by_group_id(vectors, "block", self._n_blocks)
        return cogroup_by_keys(self.pairs, vectors, ["block"]).applyInArrow(
            process_block, schema
        )


class _PackedBlocks:
    """Blocks of pairs that look up the fixed side's vectors in stored shards."""

    def __init__(self, pairs: DataFrame, n_pairs: int, partition_key: Column):
        self._blocks = pack_blocks(pairs, n_pairs, partition_key, ridge.arranged)
        self.tables = [self._blocks]

    def summarise(
        self, fixed_vectors: PackedVectors, finalizer: SolutionFinalizer, schema: str
    ) -> DataFrame:
        def finalize_groups(groups: ridge.Moments) -> Iterator[pa.RecordBatch]:
            return (pa.record_batch(finalizer(*group)) for group in groups)

        return self.map_moments(fixed_vectors, finalize_groups, schema)

    def map_moments(
        self, fixed_vectors: PackedVectors, handler: MomentsHandler, schema: str
    ) -> DataFrame:
        rank = fixed_vectors.rank

        def process_block(
            pairs: pa.Table, shards: Iterator[pa.Table]
        ) -> Iterator[pa.RecordBatch]:
            return handler(ridge.moments_from_shards(pairs, shards, rank))

        return map_blocks_with_shards(
            self._blocks, fixed_vectors.shards, process_block, schema
        )


class RidgeSolver:
    """Solves for the vectors of ``key`` by ridge regression on per-pair rating sums.

    Ids are partitioned into bounded-size blocks, and each vector of the fixed (partner) side is
    sent once to every block that needs it. A hot id with more pairs than fit in a block is salted
    across several blocks, whose partial moments are summed before solving.

    With ``in_shards``, no vectors are shuffled: the fixed vectors are written once and every block
    reads them all, so the caller must have checked that they fit in a single section.
    """

    def __init__(self, rating_sums: ScratchTable, key: str, in_shards: bool = False):
        limit = GROUP_ROWS.of(rating_sums.rows.sparkSession)
        self.in_shards = in_shards
        blocks_cls = _PackedBlocks if in_shards else _Blocks
        pairs = rating_sums.rows.withColumnsRenamed(
            {key: "id", PARTNER_KEY[key]: "partner"}
        )
        self._key, self._n_pairs = key, rating_sums.count
        self._id_type = dict(pairs.dtypes)["id"]
        self._split = None
        if hot_keys := find_hot_keys(pairs, "id", rating_sums.count):
            sizes = broadcast_if_under_row_limit(hot_keys.rows, hot_keys.count)
            salted_key = F.struct(
                "id", hash_bucket("partner", F.ceil(2 * F.col("group_size") / limit))
            )
            self._split = blocks_cls(
                lookup_join(pairs, sizes, "id"), hot_keys.measures["n_rows"], salted_key
            )
            pairs = lookup_join(pairs, sizes, "id", "left_anti")
        self._whole = blocks_cls(pairs, rating_sums.count, F.col("id"))

    def __enter__(self) -> "RidgeSolver":
        """Cache the blocks, so repeated solves only transfer the fixed vectors."""
        for table in self._tables():
            table.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        for table in reversed(self._tables()):
            table.unpersist()

    def solve(
        self,
        fixed_vectors: Vectors,
        reg: float = DEFAULT_REG,
        gram_offset: np.ndarray | float = 0.0,
    ) -> Vectors:
        """Minimise each id's squared error plus ``reg * n_ratings`` times its squared L2 norm.

        Missing fixed vectors are treated as zeros. ``gram_offset`` is a matrix added to every id's
        normal equations. The result also includes ``n_ratings`` and the residual ``squared_error``.
        """
        if reg <= 0:
            raise ValueError(f"reg must be above 0 for a unique solution, got {reg}")
        rank = fixed_vectors.rank
        schema = f"id {self._id_type}, {SOLUTION_COLUMNS}"
        if self.in_shards and not isinstance(fixed_vectors, PackedVectors):
            folder = ScratchFolder(fixed_vectors.spark)
            fixed_vectors, _ = write_vectors(fixed_vectors, folder.path, in_shards=True)

        def solve_group(ids: pa.Array, n: np.ndarray, moments: np.ndarray) -> dict:
            return {"id": ids, **ridge.solve(n, moments, reg, gram_offset)}

        def solve_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(solve_group(*group))
                for group in _decode_moments(batches, rank)
            )

        solved = self._whole.summarise(fixed_vectors, solve_group, schema)
        if self._split is not None:
            solved = solved.union(
                self._added_moments(fixed_vectors).mapInArrow(solve_moments, schema)
            )
        return Vectors(
            solved.withColumnRenamed("id", self._key), self._key, rank, self._n_pairs
        )

    def solve_into_shards(
        self, fixed_vectors: PackedVectors, reg: float, gram_offset: np.ndarray | float
    ) -> PackedVectors:
        """Like ``solve``, but return only the vectors, as float32 shards. Requires ``in_shards``."""
        key, rank = self._key, fixed_vectors.rank

        def solve_group(
            ids: pa.Array, n: np.ndarray, moments: np.ndarray
        ) -> pa.RecordBatch:
            features = ridge.solve_normal_equations(
                n, moments, reg, gram_offset
            ).astype(np.float32)
            return pa.record_batch({key: ids, "features": from_matrix(features)})

        def solve_and_pack(groups: ridge.Moments) -> Iterator[pa.RecordBatch]:
            for shard_batches in batched(
                (solve_group(*group) for group in groups), GROUPS_PER_SHARD
            ):
                yield pa.record_batch(
                    {"packed": serialize_batches(list(shard_batches))}
                )

        def solve_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return solve_and_pack(_decode_moments(batches, rank))

        shards = self._whole.map_moments(fixed_vectors, solve_and_pack, PACKED_COLUMN)
        if self._split is not None:
            hot_key_shards = self._added_moments(fixed_vectors).mapInArrow(
                solve_moments, PACKED_COLUMN
            )
            shards = shards.union(hot_key_shards)
        schema = f"{key} {self._id_type}, features array<float>"
        return PackedVectors.of(shards, schema, key, rank, self._n_pairs)

    def _tables(self) -> list[DataFrame]:
        return [
            table
            for blocks in (self._whole, self._split)
            if blocks
            for table in blocks.tables
        ]

    def _added_moments(self, fixed_vectors: Vectors) -> DataFrame:
        def as_columns(ids: pa.Array, n: np.ndarray, moments: np.ndarray) -> dict:
            return {"id": ids, "n": n, "moments": from_matrix(moments)}

        schema = f"id {self._id_type}, n bigint, moments array<double>"
        ordered_moments = F.sort_array(F.collect_list(F.struct("pos", "moment")))[
            "moment"
        ]
        return (
            self._split.summarise(fixed_vectors, as_columns, schema)
            .select("id", "n", F.posexplode("moments"))
            .groupBy("id", "pos")
            .agg(F.sum("n").alias("n"), F.sum("col").alias("moment"))
            .groupBy("id")
            .agg(F.max("n").alias("n"), ordered_moments.alias("moments"))
        )


def _decode_moments(batches: Iterator[pa.RecordBatch], rank: int) -> ridge.Moments:
    for batch in batches:
        moments = to_matrix(batch["moments"]).reshape(-1, rank + 1, rank + 1)
        yield batch["id"], batch["n"].to_numpy(), moments


def compute_gram_matrix(vectors: Vectors) -> np.ndarray:
    """Compute the ``rank`` by ``rank`` sum of each vector's outer product with itself."""

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["features"])
            entries = (matrix.T @ matrix).ravel()
            yield pa.record_batch({"pos": np.arange(len(entries)), "entry": entries})

    partial_grams = vectors.table.select("features").mapInArrow(
        compute_partial_grams, "pos bigint, entry double"
    )
    gram = np.zeros(vectors.rank**2)
    for pos, entry in partial_grams.groupBy("pos").sum("entry").collect():
        gram[pos] = entry
    return gram.reshape(vectors.rank, vectors.rank)


def fold_in_users(
    model: FactorModel, df: DataFrame, reg: float = DEFAULT_REG
) -> Vectors:
    """Compute vectors for users missing from ``model``, using their ratings of known books."""
    new_user_ratings = filter_known_ids(
        model.books, filter_unknown_ids(model.users, df)
    )
    return RidgeSolver(materialize_rating_sums(new_user_ratings), "user_id").solve(
        model.books, reg
    )


def fold_in_books(
    model: FactorModel, df: DataFrame, reg: float = DEFAULT_REG
) -> Vectors:
    """Compute vectors for books missing from ``model``, using their ratings from known users."""
    new_book_ratings = filter_known_ids(
        model.users, filter_unknown_ids(model.books, df)
    )
    return RidgeSolver(materialize_rating_sums(new_book_ratings), "book_id").solve(
        model.users, reg
    )


def append_book_vectors(model: FactorModel, new_vectors: DataFrame) -> FactorModel:
    """Return ``model`` extended with ``(book_id, features)`` rows for books with no vector yet.

    Existing indices and values are preserved: book vectors use the wider of the two precisions. A
    new book never reuses the index of an orphaned factor row (one with no dictionary entry).
    """
    factors = model.book_factors.select("id", "features")
    index = extend_dictionary(
        model.book_index, new_vectors, "book_id", factors.select("id")
    ).drop("is_new")
    new_factors = new_vectors.join(index, "book_id").select("idx", "features")
    return replace(
        model,
        book_index=index,
        book_factors=factors.union(new_factors),
        most_books=None,
    )

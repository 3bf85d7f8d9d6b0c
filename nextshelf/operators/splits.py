"""User sampling and train/validation/test splits.

Random assignments are derived from a hash of the ids. Hashing needs no shuffle, is independent of
the other rows in the table, and gives the same result in streaming and batch jobs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.draws import SEED, keyed_uniform
from nextshelf.functions.ratings import has_ids, is_read
from nextshelf.operators.interactions import (
    ACTIVITY_THRESHOLD,
    active_users,
    distinct_pairs,
    project_ratings,
    filter_valid_reads,
    union_interactions,
)
from nextshelf.operators.joins import lookup_join
from nextshelf.operators.numbering import add_group_row_number
from nextshelf.sources.scratch import materialize

SPLITS = ("train", "val", "test")
STAGES = ("raw", "read", "active", "sample", *SPLITS)


@dataclass(frozen=True)
class SplitRule:
    """Configuration for sampling users and assigning their rows to splits.

    Users who have read more than ``more_than`` books are sampled at ``fraction`` and assigned to
    cohorts by ``weights``. For validation and test users, a ``holdout`` fraction of their books is
    held out; the rest stay in the training set so that these users are not cold-start.
    """

    more_than: int = ACTIVITY_THRESHOLD
    fraction: float = 0.01
    weights: tuple[float, float, float] = (0.6, 0.2, 0.2)
    holdout: float = 0.5
    seed: int = SEED

    def __post_init__(self):
        if not (0 <= self.fraction <= 1 and 0 <= self.holdout <= 1):
            raise ValueError("fraction and holdout must lie between 0 and 1")
        if (
            len(self.weights) != len(SPLITS)
            or min(self.weights) < 0
            or sum(self.weights) <= 0
        ):
            raise ValueError(
                "weights must be three numbers, none negative and not all zero"
            )

    def is_sampled(self) -> Column:
        if self.fraction == 1:
            return F.col("user_id").isNotNull()
        return sample_draw(self.seed) < self.fraction

    def cohort(self) -> Column:
        draw = keyed_uniform("split", "user_id", seed=self.seed)
        train_frac, val_frac, _ = (
            weight / sum(self.weights) for weight in self.weights
        )
        return (
            F.when(draw < train_frac, "train")
            .when(draw < train_frac + val_frac, "val")
            .otherwise("test")
        )

    def is_held_out(self) -> Column:
        return holdout_draw(self.seed) >= 1 - self.holdout

    def split(self) -> Column:
        return F.when(self.is_held_out(), self.cohort()).otherwise("train")


def sample_draw(seed: int = SEED) -> Column:
    """Return a deterministic uniform value per user; increasing fractions give nested samples."""
    return keyed_uniform("sample", "user_id", seed=seed)


def holdout_draw(seed: int = SEED) -> Column:
    """Return a deterministic uniform value per user-book pair, so a pair's rows share a split."""
    return keyed_uniform("holdout", "user_id", "book_id", seed=seed)


def assign_fold(n_folds: int, seed: int = SEED) -> Column:
    return F.floor(
        keyed_uniform("fold", "user_id", "book_id", seed=seed) * n_folds
    ).cast("int")


def sample_users(df: DataFrame, rule: SplitRule = SplitRule()) -> DataFrame:
    """Sample a fraction of the users and return all of their rows."""
    return df.filter(rule.is_sampled())


def split_users(users_df: DataFrame, rule: SplitRule = SplitRule()) -> DataFrame:
    """Add each user's ``cohort``."""
    return users_df.withColumn("cohort", rule.cohort())


def holdout_per_user(df: DataFrame, rule: SplitRule = SplitRule()) -> DataFrame:
    """Add a ``held_out`` flag, sampled independently per pair, so a user's split may be uneven."""
    return df.withColumn("held_out", rule.is_held_out())


def prepare_splits(
    log_df: DataFrame, rule: SplitRule = SplitRule(), active_df: DataFrame | None = None
) -> DataFrame:
    """Return the read interactions of sampled active users, with a ``split`` column.

    If ``active_df`` is omitted, active users are computed from the sample only. They are
    materialized so that Spark knows their size and can avoid shuffling the wide log rows.
    """
    sampled_df = sample_users(filter_valid_reads(log_df), rule)
    if active_df is None:
        active_df = materialize(
            active_users(sampled_df, rule.more_than).select("user_id")
        )
    return lookup_join(sampled_df, active_df, "user_id", "left_semi").withColumn(
        "split", rule.split()
    )


def user_funnel(
    log_df: DataFrame, rule: SplitRule = SplitRule(), active_df: DataFrame | None = None
) -> DataFrame:
    """Count the rows, users and books at each preparation stage in ``STAGES``.

    Each row gets a bitmask of the stages it reaches, so one aggregation covers all seven.
    """
    if active_df is None:
        active_df = materialize(active_users(log_df, rule.more_than).select("user_id"))
    bits = {stage: 1 << position for position, stage in enumerate(STAGES)}
    split_bit = F.create_map(*(F.lit(x) for s in SPLITS for x in (s, bits[s])))[
        rule.split()
    ]
    sample_mask = F.when(rule.is_sampled(), bits["sample"] + split_bit).otherwise(0)
    active_mask = F.when(F.col("is_active"), bits["active"] + sample_mask).otherwise(0)
    stage_mask = bits["raw"] + F.when(
        is_read() & has_ids(), bits["read"] + active_mask
    ).otherwise(0)

    flags_df = active_df.select("user_id", F.lit(True).alias("is_active"))
    grouped_df = (
        lookup_join(
            log_df.select("user_id", "book_id", "is_read"), flags_df, "user_id", "left"
        )
        .withColumn("reached", stage_mask)
        .groupingSets(
            [["reached"], ["user_id"], ["book_id"]], "reached", "user_id", "book_id"
        )
        .agg(F.bit_or("reached").alias("stages"), F.count("*").alias("n_rows"))
    )

    def count_stage(stage: str) -> Column:
        in_stage = F.col("stages").bitwiseAND(bits[stage]) > 0
        n_rows = F.sum(F.when(in_stage & F.col("reached").isNotNull(), F.col("n_rows")))
        return F.struct(
            F.lit(stage).alias("stage"),
            F.coalesce(n_rows, F.lit(0)).alias("n_rows"),
            F.count(F.when(in_stage, F.col("user_id"))).alias("n_users"),
            F.count(F.when(in_stage, F.col("book_id"))).alias("n_books"),
        )

    return grouped_df.agg(F.array(*map(count_stage, STAGES)).alias("funnel")).select(
        F.inline("funnel")
    )


def holdout_exact_half(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Return one row per pair, with half of each user's books (rounded down) ``held_out``."""
    pairs_df = df.groupBy("user_id", "book_id").agg(F.count("*").alias("n_rows"))
    draws_df = pairs_df.withColumn("draw", holdout_draw(seed))
    is_held_out = F.col("place") * 2 > F.col("group_size") + 1
    return add_group_row_number(draws_df, "user_id", ["draw", "book_id"]).select(
        "user_id", "book_id", "n_rows", is_held_out.alias("held_out")
    )


def holdout_latest(
    df: DataFrame, activity_threshold: int = ACTIVITY_THRESHOLD
) -> DataFrame:
    """Split each active user's books by first read time: last to test, second to last to val."""
    pairs_df = df.groupBy("user_id", "book_id").agg(
        F.min("updated_at").alias("first_read_at")
    )
    n_later_books = F.col("group_size") - F.col("place")
    split = (
        F.when(n_later_books == 0, "test")
        .when(n_later_books == 1, "val")
        .otherwise("train")
    )
    return (
        add_group_row_number(pairs_df, "user_id", ["first_read_at", "book_id"])
        .filter(F.col("group_size") > activity_threshold)
        .select(*pairs_df.columns, F.col("place").alias("seq"), split.alias("split"))
    )


def find_leaked_pairs(
    train_df: DataFrame, val_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Return the user-book pairs found in more than one split, flagging conflicting ratings."""

    def tag_split(df: DataFrame, split: str) -> DataFrame:
        return project_ratings(df.filter(has_ids())).withColumn("of", F.lit(split))

    tagged_df = (
        tag_split(train_df, "train")
        .union(tag_split(val_df, "val"))
        .union(tag_split(test_df, "test"))
    )
    pairs_df = tagged_df.groupBy("user_id", "book_id").agg(
        *(F.count_if(F.col("of") == split).alias(f"n_{split}") for split in SPLITS),
        F.coalesce(F.min("rating") < F.max("rating"), F.lit(False)).alias(
            "ratings_differ"
        ),
    )
    return pairs_df.filter(
        sum((F.col(f"n_{split}") > 0).cast("int") for split in SPLITS) >= 2
    )


def exclude_train_pairs(
    train_df: DataFrame, *held_out_dfs: DataFrame
) -> list[DataFrame]:
    """Drop the user-book pairs in ``train_df`` from each held-out table. Null ids never match.

    The much larger ``train_df`` is scanned only once for all held-out tables.
    """
    join_keys = ["user_id", "book_id"]
    held_out_pairs_df = distinct_pairs(
        union_interactions(*(df.select(join_keys) for df in held_out_dfs))
    )
    leaked_df = materialize(
        distinct_pairs(train_df).join(held_out_pairs_df, join_keys, "left_semi")
    )
    return [
        df.join(leaked_df, join_keys, "left_anti").select(df.columns)
        for df in held_out_dfs
    ]

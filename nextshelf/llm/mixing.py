"""Mix data sources according to weights that change during training.

Training progress runs from 0 to 1, and each source has a piecewise linear weight schedule over that
range. The schedule's integral sets the source's target word count, and its cumulative integral sets
how many words are consumed by each point. Each source's documents are ordered by a seeded hash, and
that order repeats every epoch. Inverting the cumulative integral at a document's word offset gives
its position in training.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextshelf.functions.draws import SEED
from nextshelf.limits import require_positive_int, task_count
from nextshelf.llm.documents import unused_column_name, with_struct_fields
from nextshelf.llm.text import let, text_or_empty, split_words
from nextshelf.operators.joins import TASK_WAVES, broadcast_if_under_row_limit
from nextshelf.operators.numbering import add_global_row_number
from nextshelf.sources.scratch import ScratchTable

# Approximate maximum rows per chunk of a source. Cumulative sums are computed per chunk.
CHUNK_ROWS = 20_000


@dataclass(frozen=True, eq=False)
class Curriculum:
    """Configuration for the data mix.

    ``schedule`` is an expression over ``source`` and ``source_rank`` (zero-based, in code point
    order, nulls last). It returns an array of two or more weights at evenly spaced points from 0 to
    1, or null to exclude the source. The mix targets ``budget`` times the corpus word count. Each
    source is capped at ``max_epochs`` epochs; any shortfall is redistributed by weight.
    """

    schedule: Column
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = SEED

    def __post_init__(self):
        require_positive_int(self.max_epochs, "max_epochs")
        if self.budget < 0:
            raise ValueError(f"budget must not be negative, got {self.budget}")


def plan_mix(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add each row's word count ``size``, its source's ``source_size`` and ``target``, and its
    training ``positions`` from 0 to 1 (empty if the row is not sampled).

    An occurrence is included if its midpoint is within the target, so a source misses its target by
    at most half a document. Null is treated as a separate source. Texts without words are never
    sampled, and long texts are not truncated. Duplicate rows and rows with null ids count as
    separate documents. Results are deterministic regardless of partitioning. Existing columns with
    these names are overwritten. Empty input gives empty output.
    """
    planned, plan_col = _with_mix_plan(docs, curriculum)
    return with_struct_fields(planned, F.col(plan_col)).drop(plan_col)


def build_training_sequence(
    docs: DataFrame, curriculum: Curriculum, position_col: str = "position"
) -> DataFrame:
    """Return one row per position assigned by ``plan_mix``, globally sorted by ``position_col``."""
    planned, plan_col = _with_mix_plan(docs, curriculum)
    exploded = planned.withColumn(
        position_col, F.explode(F.col(plan_col).positions)
    ).drop(plan_col)
    return exploded.orderBy(position_col, "source")


def _with_mix_plan(docs: DataFrame, curriculum: Curriculum) -> tuple[DataFrame, str]:
    """Add the mix plan as a struct column and return the DataFrame and that column's name."""
    size_col, hash_col, chunk_col, meta_col, offset_col, plan_col = (
        unused_column_name(docs, name)
        for name in ("size", "draw", "stretch", "offer", "before", "plan")
    )
    n_chunks = max(
        TASK_WAVES * task_count(docs.sparkSession), docs.count() // CHUNK_ROWS
    )
    chunked = docs.withColumns(
        {
            size_col: F.size(split_words(text_or_empty())).cast("long"),
            hash_col: F.xxhash64(F.lit(curriculum.seed), "doc_id", "text"),
        }
    ).withColumn(chunk_col, F.shiftright(hash_col, 64 - n_chunks.bit_length()))

    sizes = chunked.groupBy("source", F.col(chunk_col).alias("stretch")).agg(
        F.sum(size_col).alias("size")
    )
    chunk_meta = _add_offsets_and_targets(ScratchTable(sizes), curriculum).select(
        F.struct("*").alias(meta_col)
    )
    meta = F.col(meta_col)
    joined = chunked.join(
        chunk_meta,
        F.col("source").eqNullSafe(meta.source) & (F.col(chunk_col) == meta.stretch),
    )
    with_offsets = joined.withColumn(
        offset_col,
        meta.before + _exclusive_cumsum(size_col, ["source", chunk_col], hash_col),
    )

    midpoint = F.col(offset_col) + F.col(size_col) / 2
    epoch_offsets = F.array(
        *(midpoint + epoch * meta.source_size for epoch in range(curriculum.max_epochs))
    )
    included = F.filter(
        epoch_offsets, lambda offset: (F.col(size_col) > 0) & (offset < meta.target)
    )
    plan = F.struct(
        F.col(size_col).alias("size"),
        meta.source_size.alias("source_size"),
        meta.target.alias("target"),
        F.transform(
            included, lambda offset: _invert_schedule(offset / meta.target, meta)
        ).alias("positions"),
    )
    return (
        with_offsets.withColumn(plan_col, plan).drop(
            size_col, hash_col, chunk_col, meta_col, offset_col
        ),
        plan_col,
    )


def _exclusive_cumsum(
    value_col: str, partition_cols: list[str], order_col: str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def _add_offsets_and_targets(chunks: ScratchTable, curriculum: Curriculum) -> DataFrame:
    """Add each chunk's word offset (``before``) and its source's size, schedule and target."""
    sizes = chunks.rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked, metrics = add_global_row_number(
        sizes, [F.asc_nulls_last("source")], "source_rank", words=F.sum("source_size")
    )
    sources = (
        ranked.withColumn(
            "schedule", _validate_schedule(curriculum.schedule.cast("array<double>"))
        )
        .withColumn("demand", _cumulative_integral(F.col("schedule")))
        .withColumn("weight", F.element_at("demand", -1))
        .withColumn("most", F.col("source_size") * curriculum.max_epochs)
    )
    words_per_weight = _solve_words_per_weight(
        sources, curriculum.budget * (metrics["words"] or 0)
    )
    target = F.least(F.col("weight") * words_per_weight, "most").alias("target")
    source_meta = sources.select(
        F.col("source").alias("name"), "source_size", "schedule", "demand", target
    )
    offsets = chunks.rows.withColumn(
        "before", _exclusive_cumsum("size", ["source"], "stretch")
    )
    source_meta = broadcast_if_under_row_limit(source_meta, metrics["count"])
    chunk_meta = offsets.join(
        source_meta, F.col("source").eqNullSafe(F.col("name"))
    ).drop("name", "size")
    return broadcast_if_under_row_limit(
        chunk_meta, chunks.count * len(chunk_meta.columns)
    )


def _validate_schedule(schedule: Column) -> Column:
    is_valid = (F.size(schedule) > 1) & F.forall(
        schedule, lambda w: (w >= 0) & ~F.isnan(w)
    )
    error = F.raise_error("a schedule needs two or more weights, none of them negative")
    zero_schedule = F.array(F.lit(0.0), F.lit(0.0))
    return (
        F.when(schedule.isNull(), zero_schedule)
        .when(is_valid, schedule)
        .otherwise(error)
    )


def _solve_words_per_weight(sources: DataFrame, total_words: float) -> float:
    """Find the words per unit of weight at which the capped targets sum to ``total_words``.

    Each pass caps sources over their limit and redistributes the rest, until no more are capped.
    """
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight > F.col("most")
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("most")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (total_words - capped_words) / float(uncapped_weight)
        prev_n_capped = n_capped


def _cumulative_integral(schedule: Column) -> Column:
    """Integrate a schedule up to each of its points using the trapezoidal rule."""

    def integrate_up_to(weight: Column, i: Column) -> Column:
        weight_sum = F.aggregate(
            F.slice(schedule, 1, i + 1), F.lit(0.0), lambda acc, w: acc + w
        )
        return (weight_sum - (schedule[0] + weight) / 2) / (F.size(schedule) - 1)

    return F.transform(schedule, integrate_up_to)


def _invert_schedule(fraction: Column, meta: Column) -> Column:
    """Return the training position at which a source reaches ``fraction`` of its target."""
    n_segments = F.size(meta.schedule) - 1
    area = fraction * meta.demand[n_segments]

    def solve_segment(segment: Column) -> Column:
        w_start = meta.schedule[segment]
        w_end = meta.schedule[segment + 1]
        remainder = (area - meta.demand[segment]) * n_segments
        weight = F.sqrt(
            F.greatest(
                w_start * w_start + 2 * (w_end - w_start) * remainder, F.lit(0.0)
            )
        )
        return (
            segment
            + F.coalesce(F.try_divide(2 * remainder, w_start + weight), F.lit(0.0))
        ) / n_segments

    n_points_reached = F.size(F.filter(meta.demand, lambda integral: integral <= area))
    return let(F.least(n_points_reached, n_segments) - 1, solve_segment)

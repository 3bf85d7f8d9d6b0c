"""Benchmark contamination detection in training text, allowing for token substitutions.

A spaced seed hashes the tokens at the ``#`` positions of a mask and skips those at ``-``. The masks
are chosen so that, wherever the allowed substitutions fall in a window, at least one mask placement
avoids them (Burkhardt and Kärkkäinen, "Better Filtering with Gapped q-Grams", 2003). Joining on
seeds therefore has no false negatives, and only the tokens around the hits need verification.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.llm.documents import KeyedResults, unused_column_name
from nextshelf.llm.text import let, text_or_empty
from nextshelf.operators.joins import (
    broadcast_if_under_row_limit,
    lookup_join,
    disable_broadcast,
)
from nextshelf.sources.scratch import ScratchTable

# Tokens are lowercased runs of letters and digits, so matching ignores case and punctuation.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapRule:
    """Texts overlap if ``window`` consecutive tokens differ in at most ``substitutions`` positions.

    A benchmark item shorter than the window must match exactly and in full. An item shorter than
    every mask is too short to indicate contamination and never matches.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("####-#-#", "#-##--###")

    def __post_init__(self):
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    output_col: str = "overlaps",
) -> DataFrame:
    """Add ``output_col``, listing each text's overlaps with ``benchmark`` (``item_id``, ``text``).

    There is one overlap per item and alignment, with the ``start`` and exclusive ``end`` token
    offsets in the document, the ``item_id``, and ``n_equal``, the number of matching tokens in that
    range.

    The result depends only on the full text, so null ids and duplicate rows need no special
    handling. Null and empty texts on either side never match. Benchmark rows are deduplicated. An
    existing ``output_col`` is overwritten. Empty ``docs`` produce no rows, and an empty benchmark
    produces empty arrays.
    """
    distinct_items = benchmark.select("item_id", _tokenize().alias("tokens")).distinct()
    items = ScratchTable(
        distinct_items.withColumn("item", F.xxhash64("item_id", "tokens")),
        n_tokens=F.coalesce(F.sum(F.size("tokens")), F.lit(0)),
    )
    item_seeds = _explode_seeds(items.rows, "item", rule).withColumnRenamed(
        "place", "item_place"
    )
    item_seeds = broadcast_if_under_row_limit(
        item_seeds, items.measures["n_tokens"] * len(rule.masks)
    )

    # Texts with the same hash share their hits, but each is verified against its own tokens.
    text_key = F.xxhash64(text_or_empty())
    texts = docs.select(text_key.alias("text_key"), _tokenize().alias("tokens"))
    hits = _explode_seeds(texts, "text_key", rule).join(item_seeds, "seed")

    candidates = _collect_hit_contexts(hits, items.rows, rule).attach(
        docs, text_key, output_col
    )
    verified = let(
        _tokenize(),
        lambda tokens: F.transform(
            output_col, lambda context: _verify_overlap(tokens, context, rule)
        ),
    )
    overlaps = F.when(F.size(output_col) > 0, F.sort_array(F.array_compact(verified)))
    return candidates.withColumn(output_col, overlaps.otherwise(F.array()))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows where ``find_overlaps`` finds an overlap, leaving the input columns unchanged."""
    temp_col = unused_column_name(docs, "overlaps")
    return (
        find_overlaps(docs, benchmark, rule, temp_col)
        .filter(F.size(temp_col) == 0)
        .drop(temp_col)
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(TOKEN_PATTERN), 0)


def _explode_seeds(texts: DataFrame, key_col: str, rule: OverlapRule) -> DataFrame:
    """Generate a ``seed`` for each mask at every token position (``place``) where it fits.

    An outer explode avoids the inferred filter that would make Spark tokenize the text again.
    """
    tokens, position = F.col("tokens"), F.col("place")
    seeds = [
        F.when(
            position + len(mask) <= F.size(tokens),
            F.xxhash64(
                F.lit(mask_index),
                *(tokens[position + offset] for offset in _mask_offsets(mask)),
            ),
        )
        for mask_index, mask in enumerate(rule.masks)
    ]
    exploded = texts.select(
        key_col, tokens, F.posexplode_outer(tokens).alias("place", "token")
    )
    return exploded.select(key_col, position, F.explode(F.array(*seeds)).alias("seed"))


def _collect_hit_contexts(
    hits: DataFrame, items: DataFrame, rule: OverlapRule
) -> KeyedResults:
    """Collect, per text, the item ``tokens`` around each alignment's hits and their ``start``."""
    shift = (F.col("place") - F.col("item_place")).alias("shift")
    alignments = hits.groupBy("text_key", "item", shift).agg(
        F.min("item_place").alias("first"), F.max("item_place").alias("last")
    )
    item_start = F.greatest(F.col("first") - rule.window + 1, -F.col("shift"), F.lit(0))
    context = F.struct(
        "item_id",
        (item_start + F.col("shift")).alias("start"),
        F.slice(
            "tokens", item_start + 1, F.col("last") + rule.window - item_start
        ).alias("tokens"),
        F.least(F.size("tokens"), F.lit(rule.window)).alias("window"),
    )
    aligned = lookup_join(alignments, disable_broadcast(items), "item")
    contexts_by_text = aligned.groupBy("text_key").agg(
        F.collect_list(context).alias("around")
    )
    return KeyedResults(contexts_by_text, load=F.size(F.flatten("around.tokens")))


def _verify_overlap(tokens: Column, context: Column, rule: OverlapRule) -> Column:
    """Return the span from the first to the last window that satisfies ``rule``, or null."""
    min_matches = F.when(context.window < rule.window, context.window).otherwise(
        rule.window - rule.substitutions
    )
    length = F.least(F.size(context.tokens), F.size(tokens) - context.start)

    def build_overlap(match_positions: Column) -> Column:
        def is_within_window(pos: Column, other_index: Column) -> Column:
            return F.abs(F.get(match_positions, other_index) - pos) < context.window

        first = F.array_min(
            F.filter(
                match_positions,
                lambda pos, i: is_within_window(pos, i + min_matches - 1),
            )
        )
        last = F.array_max(
            F.filter(
                match_positions,
                lambda pos, i: is_within_window(pos, i - min_matches + 1),
            )
        )
        span = F.struct(
            (context.start + first).alias("start"),
            (context.start + last + 1).alias("end"),
            context.item_id.alias("item_id"),
            (
                F.array_position(match_positions, last)
                - F.array_position(match_positions, first)
                + 1
            ).alias("n_equal"),
        )
        return F.when(first.isNotNull() & (length >= context.window), span)

    positions = F.transform(
        context.tokens, lambda t, i: F.when(F.get(tokens, context.start + i) == t, i)
    )
    return let(F.array_compact(positions), build_overlap)

"""Substring deduplication: remove passages seen earlier in the corpus, using suffix automata.

Texts are split into overlapping pieces. Reference pieces are hash-partitioned into shards, and a
suffix automaton is built per shard. Streaming a query piece through it yields matching statistics:
for each word, the longest match in the shard at an earlier corpus position. Maximal matches that
reach the length threshold are removed.

The corpus is matched against itself, so querying every shard with every piece would be quadratic.
Window fingerprints are therefore used first to find which pieces contain duplicates, and which
shards each must be matched against.
"""

import marshal
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from nextshelf.functions.draws import hash_bucket
from nextshelf.kernels.arrays import (
    list_lengths,
    concat_ranges,
    group_row_indices,
    start_offsets,
)
from nextshelf.limits import Limit, require_positive_int
from nextshelf.llm.documents import KeyedCorpus, unused_column_name, with_struct_fields
from nextshelf.llm.fingerprints import link_shared_fingerprints
from nextshelf.llm.kernels.blocks import Words, iter_blocks
from nextshelf.llm.kernels.suffix_automaton import (
    PassageKey,
    SuffixAutomaton,
    maximal_spans,
)
from nextshelf.llm.text import text_or_empty
from nextshelf.operators.joins import repartition_by_group_id, disable_broadcast
from nextshelf.sources.scratch import (
    ScratchTable,
    broadcast,
    materialize,
    prompt_shuffle_cleanup,
)

# Maximum reference size, in words, for broadcasting the automata (about 60 bytes per word). Above
# this, query pieces are shuffled to the tasks that build the automata.
BROADCAST_WORDS = Limit("spark.nextshelf.broadcastWords", 500_000)

MIN_WORDS = 50
PIECE_WINDOWS = 64
SHARD_PIECES = 256

MATCH_SCHEMA = pa.schema([(name, pa.int64()) for name in ("key", "start", "end")])
DEDUP_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept_text": pa.string(),
    }
)


def deduplicate_substrings(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every word in a sequence of ``min_words`` words that also starts earlier in the input.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same text.
    Adds ``n_words``, ``n_removed``, the ``removed`` spans (word offsets, end exclusive) and
    ``kept_text``, the remaining words joined by single spaces.

    Null and empty texts produce an empty ``kept_text``. Duplicate rows count as one document and
    get the same result. Null ids sort last, and different texts with the same id are ordered by
    digest. Existing output columns are overwritten, and empty input produces empty output.
    """
    require_positive_int(min_words, "min_words")
    with prompt_shuffle_cleanup(docs.sparkSession):
        corpus = KeyedCorpus.of(docs)
        matches = _find_duplicate_spans(
            corpus, _link_duplicate_pieces(corpus, min_words), min_words
        )
        spans_agg = F.collect_list(F.array("start", "end")).alias("spans")
        spans_by_key = materialize(matches.groupBy("key").agg(spans_agg))
    # Duplicates affect a large fraction of any corpus, so never broadcast spans or routes.
    spans_col = unused_column_name(docs, "spans")
    docs_with_spans = corpus.rows.join(
        disable_broadcast(spans_by_key.toDF(corpus.key, spans_col)), corpus.key, "left"
    )

    @F.arrow_udf(from_arrow_type(DEDUP_RESULT_TYPE))
    def remove_duplicate_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for block in iter_blocks(
            pa.record_batch(list(b), ["text", "spans"]) for b in batches
        ):
            texts = block["text"].cast(pa.large_binary()).to_pylist()
            yield pa.array(
                map(_remove_spans, texts, block["spans"].to_pylist()), DEDUP_RESULT_TYPE
            )

    return with_struct_fields(
        docs_with_spans, remove_duplicate_spans(text_or_empty(), spans_col)
    ).drop(spans_col, corpus.key)


def _link_duplicate_pieces(corpus: KeyedCorpus, min_words: int) -> ScratchTable:
    """Link the piece of each duplicate window to an earlier piece containing the same window."""

    def fingerprint_windows(
        texts: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, counts = Words.of(texts).window_hashes(min_words)
        parts = concat_ranges(np.zeros_like(counts), counts) // PIECE_WINDOWS
        return hashes, np.repeat(np.arange(len(counts)), counts), parts

    links = link_shared_fingerprints(corpus.texts, fingerprint_windows, corpus.n_bytes)
    return ScratchTable(
        links.select("key", "part", "earlier_key", "earlier_part").distinct()
    )


def _find_duplicate_spans(
    corpus: KeyedCorpus, links: ScratchTable, min_words: int
) -> DataFrame:
    """Return the maximal duplicate spans of all pieces as ``key``, ``start`` and ``end``.

    Pieces that share a window are linked in a chain, so even a passage that appears in most texts
    causes no skew across shards.
    """
    spark = links.rows.sparkSession
    schema = from_arrow_type(pa.struct(MATCH_SCHEMA))
    n_shards = links.count // SHARD_PIECES + 1
    pieces = _route_pieces_to_shards(corpus, links.rows, n_shards, min_words)

    def build_and_match(shard: pa.Table) -> pa.Table:
        return _match_pieces(shard, _build_automaton(shard), min_words)

    if links.count * (PIECE_WINDOWS + min_words) > BROADCAST_WORDS.of(spark):
        shards = repartition_by_group_id(pieces, "shard", n_shards).groupBy("shard")
        return shards.applyInArrow(build_and_match, schema)

    def build_serialized_automaton(shard: pa.Table) -> pa.Table:
        serialized = marshal.dumps(tuple(_build_automaton(shard)))
        return pa.table({"shard": shard["shard"][:1], "automaton": [serialized]})

    pieces = materialize(pieces)
    references = repartition_by_group_id(
        pieces.where("is_reference"), "shard", n_shards
    ).groupBy("shard")
    automaton_rows = references.applyInArrow(
        build_serialized_automaton, "shard int, automaton binary"
    ).collect()
    automata = broadcast(spark, dict(automaton_rows))

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries in map(pa.table, batches):
            for shard in map(queries.take, group_row_indices(queries["shard"])):
                automaton = SuffixAutomaton(
                    *marshal.loads(automata.value[shard["shard"][0].as_py()])
                )
                yield from _match_pieces(shard, automaton, min_words).to_batches()

    return pieces.where("is_visitor").mapInArrow(match_batches, schema)


def _route_pieces_to_shards(
    corpus: KeyedCorpus, links: DataFrame, n_shards: int, min_words: int
) -> DataFrame:
    """Return each piece's ``text`` once per ``shard`` in which it is a reference or a query."""

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            words = Words.of(block["text"])
            routes = pa.RecordBatch.from_struct_array(block["routes"].flatten())
            row_indices = np.repeat(
                np.arange(len(block)), list_lengths(block["routes"])
            )
            start = (
                start_offsets(words.counts)[row_indices]
                + routes["part"].to_numpy() * PIECE_WINDOWS
            )
            end = np.minimum(
                start + PIECE_WINDOWS + min_words - 1,
                np.cumsum(words.counts)[row_indices],
            )
            data, bounds = words.data.tobytes(), zip(
                words.starts[start], words.ends[end - 1]
            )
            yield routes.append_column(
                "text", pa.array([data[a:b] for a, b in bounds], pa.binary())
            )

    links = links.withColumn(
        "shard", hash_bucket(F.struct("earlier_key", "earlier_part"), n_shards)
    )
    roles = F.stack(
        F.lit(2),
        "key",
        "part",
        F.lit(False),
        "earlier_key",
        "earlier_part",
        F.lit(True),
    )
    routes = (
        links.select("shard", roles.alias("key", "part", "is_reference"))
        .groupBy("shard", "key", "part")
        .agg(
            F.bool_or("is_reference").alias("is_reference"),
            F.bool_or(~F.col("is_reference")).alias("is_visitor"),
        )
    )
    routes_by_key = routes.groupBy("key").agg(
        F.collect_list(F.struct(*routes.columns)).alias("routes")
    )
    texts = corpus.texts.dropDuplicates(["key"]) if corpus.has_repeats else corpus.texts
    return texts.join(disable_broadcast(routes_by_key), "key").mapInArrow(
        extract_pieces,
        "shard int, key long, part long, is_reference boolean, is_visitor boolean, text binary",
    )


def _tokenize_passages(
    pieces: pa.Table, role_col: str
) -> dict[PassageKey, list[bytes]]:
    keys, parts, texts = (
        pieces.filter(pieces[role_col]).select(["key", "part", "text"]).columns
    )
    return dict(
        zip(
            zip(keys.to_pylist(), parts.to_pylist()),
            map(bytes.split, texts.to_pylist()),
        )
    )


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton.of(_tokenize_passages(shard, "is_reference"))


def _match_pieces(
    pieces: pa.Table, automaton: SuffixAutomaton, min_words: int
) -> pa.Table:
    matches = [
        (key, part * PIECE_WINDOWS + start, part * PIECE_WINDOWS + end)
        for (key, part), words in _tokenize_passages(pieces, "is_visitor").items()
        for start, end in maximal_spans(
            automaton.matching_statistics(words, (key, part)), min_words
        )
    ]
    return pa.table(
        list(np.array(matches, np.int64).reshape(-1, len(MATCH_SCHEMA)).T),
        schema=MATCH_SCHEMA,
    )


def _remove_spans(text: bytes, spans: list[list[int]] | None) -> tuple:
    """Remove possibly overlapping spans from a text and return a ``DEDUP_RESULT_TYPE`` tuple."""
    words = text.split()
    kept_words = []
    removed_spans = []
    prev_end = 0
    for start, end in sorted(spans or ()):
        if removed_spans and start <= prev_end:
            start = removed_spans.pop()[0]
        else:
            kept_words += words[prev_end:start]
        prev_end = max(prev_end, end)
        removed_spans.append((start, prev_end))
    kept_words += words[prev_end:]
    return (
        len(words),
        len(words) - len(kept_words),
        removed_spans,
        b" ".join(kept_words),
    )

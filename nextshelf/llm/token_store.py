"""ORC storage for token ids, which training jobs can read in parallel or by document.

A store is a published directory of ORC shards with one row per document. ORC's version 0.12 writer
run-length encodes the integer streams and splits each shard into stripes that Spark reads in
separate tasks. Each row group (1,000 rows by default) has min/max statistics and a Bloom filter on
``doc_id``, so a lookup skips the other row groups regardless of document order.
"""

import json
import re
import string
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nextshelf.kernels.arrays import list_lengths, start_offsets
from nextshelf.limits import task_count
from nextshelf.llm.kernels.blocks import iter_blocks
from nextshelf.llm.kernels.fragments import FragmentCache
from nextshelf.llm.text import text_or_empty
from nextshelf.llm.workers import WorkerCache
from nextshelf.sources.versions import VersionedOutput, Version

ENCODED_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>"
STORED_SCHEMA = f"{ENCODED_SCHEMA}, shard int"

# Byte-level BPE treats Latin letters with an optional leading space as one word. It maps bytes that
# are not printable Latin-1 characters to code points starting at 256.
PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſ]+")
NON_PRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
BYTE_TO_CODE_POINT = {byte: 256 + i for i, byte in enumerate(NON_PRINTABLE_BYTES)}


@dataclass(frozen=True)
class OrcLayout:
    stripe_bytes: int = 16 * 2**20
    rows_per_index_entry: int = 1_000
    bloom_false_positives: float = 0.01

    @property
    def options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            "orc.compression.zstd.level": 1,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.create.index": "true",
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_tokens(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str | Path,
    end_id: int,
    order: Column | None = None,
    layout: OrcLayout = OrcLayout(),
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, publish the store and return ``read_tokens``.

    ``tokenizer_path`` is a JSON file from the tokenizers library; only the driver needs it.
    Documents are sorted by ``order`` (``doc_id`` by default) with nulls last. Ties are broken by a
    hash of the text, and duplicate rows are preserved. A null or empty text encodes to just
    ``end_id``. Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    encoder = WorkerCache(spark, Encoder(Path(tokenizer_path).read_text("utf-8")))
    order = F.col("doc_id") if order is None else order
    df = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        order.alias("order"),
    )
    df = df.withColumn("tie", F.xxhash64("text"))
    sort_keys = (F.asc_nulls_last("order"), "tie")
    sorted_df = df.repartitionByRange(
        task_count(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for block in iter_blocks(batches):
            ids = encoder.value.encode(block["text"], end_id)
            lengths = list_lengths(ids)
            columns = [
                block["doc_id"],
                token_offset + start_offsets(lengths),
                lengths,
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "offset", "n_tokens", "ids"])
            token_offset += lengths.sum()

    encoded = sorted_df.select("doc_id", "text").mapInArrow(
        encode_shard, ENCODED_SCHEMA
    )
    shards = encoded.withColumn("shard", F.spark_partition_id())
    with VersionedOutput(spark, store_dir).publish(
        tokenizer=Path(tokenizer_path).name, end_id=end_id
    ) as store:
        shards.write.options(**layout.options).orc(store.path)
        stored_df = spark.read.schema(STORED_SCHEMA).orc(store.path)
        shard_sizes = dict(stored_df.groupBy("shard").sum("n_tokens").collect())
        lengths = (
            shard_sizes.get(shard, 0)
            for shard in range(max(shard_sizes, default=0) + 1)
        )
        store.notes["shard_starts"] = list(accumulate(lengths, initial=0))
    return read_tokens(spark, store_dir)


def read_tokens(
    spark: SparkSession, store_dir: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``.

    If ``doc_ids`` is given, only row groups that may contain one of them are decoded.
    """
    predicate = F.lit(True) if doc_ids is None else F.col("doc_id").isin(list(doc_ids))
    return _scan_store(spark, _get_current_version(spark, store_dir), predicate)


def read_token_range(
    spark: SparkSession, store_dir: str, start: int, stop: int
) -> DataFrame:
    """Like ``read_tokens``, but sliced to the global token offsets in ``[start, stop)``.

    Training jobs use this to read their assigned range or to resume. Min/max statistics in the
    stripes and row indexes prune the other shards and everything after ``stop``. Out-of-range
    offsets return no rows.
    """
    store = _get_current_version(spark, store_dir)
    starts = store.notes["shard_starts"]
    shard = F.col("shard")
    first_shard, last_shard = (
        bisect_right(starts, position) - 1 for position in (start, stop - 1)
    )
    starts_before_stop = (shard < last_shard) | (
        F.col("offset") < stop - starts[last_shard]
    )
    df = _scan_store(
        spark, store, shard.between(first_shard, last_shard) & starts_before_stop
    )
    slice_start = F.greatest("start", F.lit(start))
    length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
    ids = F.slice("ids", slice_start - F.col("start") + 1, length)
    return df.filter(length > 0).withColumns(
        {"start": slice_start, "n_tokens": length, "ids": ids}
    )


def _get_current_version(spark: SparkSession, store_dir: str) -> Version:
    if store := VersionedOutput(spark, store_dir).current():
        return store
    raise FileNotFoundError(f"there is no token store at {store_dir}")


def _scan_store(spark: SparkSession, store: Version, predicate: Column) -> DataFrame:
    df = spark.read.schema(STORED_SCHEMA).orc(store.path).filter(predicate)
    starts = F.expr(
        f"array({', '.join(f'{start}L' for start in store.notes['shard_starts'])})"
    )
    start = starts[F.col("shard")] + F.col("offset")
    return df.select("doc_id", start.alias("start"), "n_tokens", "ids")


def with_checksums(tokens_df: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian uint32 values."""

    @F.arrow_udf("long")
    def crc32(id_lists: pa.Array) -> pa.Array:
        checksums = [
            zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in id_lists
        ]
        return pa.array(checksums, pa.int64())

    return tokens_df.withColumn("ids_crc32", crc32("ids")).drop("ids")


def stored_order() -> Column:
    """Return a sort key for the physical row order of a table written by Spark."""
    file_name = F.input_file_name()
    return F.struct(
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )


class Encoder:
    """Tokenizes texts. Each Python worker loads the tokenizer once and caches frequent words."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        fragments, bounds = self._memo.apply(texts)
        offsets = fragments.offsets.to_numpy()[bounds]
        ids = np.insert(fragments.flatten().to_numpy(), offsets[1:], end_id)
        return pa.ListArray.from_arrays(
            (offsets + np.arange(len(offsets))).astype(np.int32), ids
        )

    @cached_property
    def _memo(self) -> FragmentCache:
        """Fragment cache. Plain words go directly to the BPE model, which halves their cost."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        can_split = _safe_split_table(json.loads(self._definition))
        is_byte_level = can_split.any()
        apply_merges = tokenizer.model.tokenize

        def encode_fragment(fragment: str) -> list[int]:
            if is_byte_level and PLAIN_WORD.fullmatch(fragment):
                byte_chars = (
                    fragment.encode().decode("latin-1").translate(BYTE_TO_CODE_POINT)
                )
                return [token.id for token in apply_merges(byte_chars)]
            return tokenizer.encode(fragment, add_special_tokens=False).ids

        return FragmentCache(can_split, encode_fragment)


def _safe_split_table(config: dict) -> np.ndarray:
    """Flag byte pairs where byte-level BPE always starts a new word; none for other tokenizers.

    The pre-tokenizer regex ends a word before whitespace that follows non-whitespace, and before
    punctuation that follows a letter. Text is never split after a byte that could end a Unicode
    whitespace character.
    """
    can_split = np.zeros((256, 256), bool)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", ())
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    modifies_text = pre_tokenizer.get("add_prefix_space") or config.get("normalizer")
    if (
        not uses_byte_level_regex
        or modifies_text
        or any(map(_affects_word_boundaries, added_tokens))
    ):
        return can_split
    can_split[np.ix_(range(0x21, 0x7F), list(b" \n"))] = True
    can_split[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    space_end_bytes = {
        chr(c).encode()[-1] for c in range(0x80, 0x3001) if chr(c).isspace()
    }
    can_split[
        np.ix_(sorted(set(range(0x80, 0xC0)) - space_end_bytes), list(b" \n"))
    ] = True
    for token in added_tokens:
        for before, after in pairwise(token["content"].encode()):
            can_split[before, after] = False
    return can_split


def _affects_word_boundaries(added: dict) -> bool:
    flags = added["lstrip"], added["rstrip"], added["single_word"]
    return any(flags) or PLAIN_WORD.fullmatch(added["content"]) is not None

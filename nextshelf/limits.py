"""Size limits that control how work is distributed. Each is a Spark config key with a default.

Exceeding a limit changes the execution plan but never the result.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A positive integer limit that a session can override with the config key ``setting``."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return require_positive_int(
            int(spark.conf.get(self.setting, str(self.default))), self.setting
        )


# Maximum vector values (rows times rank) to broadcast. Larger catalogues are joined in tiles.
BROADCAST_VALUES = Limit("spark.nextshelf.broadcastValues", 10_000_000)

# Maximum rows to broadcast for any table with a known row count.
BROADCAST_ROWS = Limit("spark.nextshelf.broadcastRows", 1_000_000)

# Maximum rows per reader or book in a single task. Larger groups are split.
GROUP_ROWS = Limit("spark.nextshelf.groupRows", 1_000_000)

# Vectors per side of a search tile, used when the catalogue is too large to broadcast.
TILE_VECTORS = Limit("spark.nextshelf.tileVectors", 50_000)

# Maximum vectors a task reads from one side, one shard at a time. Larger catalogues are searched in
# several sections, and larger models are fitted using shuffles.
SECTION_VECTORS = Limit("spark.nextshelf.sectionVectors", 8_000_000)

# Id pairs counted or returned per tile.
TILE_PAIRS = Limit("spark.nextshelf.tilePairs", 8_000_000)

# Id pairs a task keeps in memory while streaming stored shards.
BLOCK_PAIRS = Limit("spark.nextshelf.blockPairs", 4_000_000)

# Maximum replicated values shuffled per step. Larger data is written once for all tasks to read.
COPIED_VALUES = Limit("spark.nextshelf.copiedValues", 50_000_000)

# Rows per bucket of a table that is read by key. Larger tables get more buckets.
BUCKET_ROWS = Limit("spark.nextshelf.bucketRows", 1_000_000)

# Maximum models fitted concurrently. Each holds its own copy of the ratings.
CONCURRENT_FITS = Limit("spark.nextshelf.concurrentFits", 8)

# Maximum total ratings across concurrent fits. Larger matrices are fitted with lower concurrency.
CONCURRENT_RATINGS = Limit("spark.nextshelf.concurrentRatings", 200_000_000)


def require_positive_int(value: int, name: str) -> int:
    """Return ``value`` if it is a positive integer, else raise a ``ValueError`` citing ``name``."""
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a positive integer, got {value!r}")
    return value


def max_broadcast_vectors(spark: SparkSession, rank: int) -> int:
    return min(BROADCAST_ROWS.of(spark), BROADCAST_VALUES.of(spark) // rank)


def task_count(spark: SparkSession) -> int:
    """Return the task count for a small but CPU-heavy stage that Spark would otherwise coalesce."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 1))

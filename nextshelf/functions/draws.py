"""Sampling and bucketing by id hash, deterministic across retries, reruns and repartitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def keyed_uniform(salt: str, *keys: str, seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1) from the first 32 bits of the MD5 of ``seed:salt:key:...``.

    Use a distinct ``salt`` for each sampling decision: with a shared one, a 1% sample would fall
    entirely into the first cohort. Returns null if any key is null.
    """
    parts = [F.concat(F.lit(":"), F.col(key).cast("string")) for key in keys]
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}"), *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / float(2**32)


def hash_bucket(key: str | Column, n_buckets: int | Column) -> Column:
    """Hash ``key`` uniformly into buckets 0 to ``n_buckets - 1``."""
    return F.pmod(F.xxhash64(key), n_buckets).cast("int")

"""Hash-bucketed tables that let key lookups scan only the relevant files."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from nextshelf.functions.draws import hash_bucket
from nextshelf.limits import BUCKET_ROWS
from nextshelf.sources import files

# Once this cap is reached, bucket size grows instead of bucket count.
MAX_BUCKETS = 2**16
BUCKET = "key_bucket"


@dataclass(frozen=True)
class Bucketing:
    """Hash bucketing on ``keys`` with a power-of-two bucket count; one means unpartitioned."""

    keys: Sequence[str]
    n_buckets: int

    @classmethod
    def for_rows(
        cls, spark: SparkSession, keys: Sequence[str], n_rows: int
    ) -> "Bucketing":
        min_buckets = max(1, math.ceil(n_rows / BUCKET_ROWS.of(spark)))
        return cls(keys, min(1 << (min_buckets - 1).bit_length(), MAX_BUCKETS))

    def write(self, df: DataFrame, path: str) -> None:
        """Write Parquet partitioned by bucket. AQE splits skewed buckets across tasks and files."""
        if self.n_buckets == 1:
            df.write.parquet(path)
        else:
            self._numbered(df).hint("rebalance", BUCKET).write.partitionBy(
                BUCKET
            ).parquet(path)

    def read(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        lookup_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read all rows, or only the buckets that the keys in ``lookup_df`` hash to."""
        paths = [path]
        if lookup_df is not None and self.n_buckets > 1:
            bucket_ids = self._numbered(lookup_df).select(BUCKET).distinct().collect()
            bucket_paths = (
                f"{path}/{BUCKET}={bucket_id}" for (bucket_id,) in bucket_ids
            )
            paths = [
                bucket_path
                for bucket_path in bucket_paths
                if files.exists(spark, bucket_path)
            ]
        return spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def _numbered(self, df: DataFrame) -> DataFrame:
        """Add the bucket column, casting integer keys to long so all widths hash the same."""
        int_cols = {
            field.name
            for field in df.schema
            if isinstance(field.dataType, IntegralType)
        }
        key = F.struct(
            *(
                F.col(name).cast("long") if name in int_cols else name
                for name in self.keys
            )
        )
        return df.withColumn(BUCKET, hash_bucket(key, self.n_buckets))

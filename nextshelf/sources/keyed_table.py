"""A merge-on-read Parquet table supporting upserts and lookups without full rewrites or scans."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nextshelf.limits import BUCKET_ROWS
from nextshelf.sources.buckets import Bucketing
from nextshelf.sources.versions import VersionedOutput

MAX_LAYERS = 8

# Maps each layer's directory name to (row count, bucket count), oldest layer first.
Layers = dict[str, tuple[int, int]]


class KeyedTable:
    """A table with one row per non-null key, stored as a base layer plus a few delta layers.

    Each upsert publishes a single version atomically and is idempotent.
    Large layers are bucketed by the ``read_by`` keys. If ``columns`` provides a DDL schema,
    reading before the first write returns an empty DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        read_by: Sequence[str] = (),
        columns: str | None = None,
    ):
        self._spark = spark
        self._output = VersionedOutput(spark, folder)
        self._keys = list(keys)
        self._read_by = list(read_by or keys)
        self._columns = columns

    @property
    def notes(self) -> dict:
        """Metadata accumulated across upserts, with the latest value for each entry."""
        current_version = self._output.current()
        return current_version.notes if current_version else {}

    def exists(self) -> bool:
        return bool(self.notes)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether an upsert has committed this ``batch_id`` or a later one."""
        return self.notes.get("batch_id", -1) >= batch_id

    def read(self, lookup_df: DataFrame | None = None) -> DataFrame:
        """Read all rows, or those matching a materialized ``lookup_df`` on the ``read_by`` keys."""
        notes = self.notes
        if notes:
            return self._merged(
                notes["layers"], StructType.fromJson(notes["schema"]), lookup_df
            )
        if self._columns is None:
            raise FileNotFoundError(
                f"nothing has been written to {self._output.folder} yet"
            )
        return self._spark.createDataFrame([], self._columns).limit(0)

    def upsert(self, df: DataFrame, **notes) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return a scan of the upserted rows."""
        single_bucket = Bucketing(self._read_by, 1)
        path = self._add(self.notes.get("layers", {}), df, single_bucket, notes)
        self._compact()
        return single_bucket.read(self._spark, path, df.schema)

    def _compact(self) -> None:
        """Compact recent layers when ``MAX_LAYERS`` is reached or a large layer is unbucketed.

        To limit write amplification, include an older layer only if the newer ones total its size.
        """
        notes = self.notes
        layers = list(notes["layers"].items())
        rows_per_bucket = BUCKET_ROWS.of(self._spark)
        sizes = [n_rows for _, (n_rows, _) in layers]
        start_candidates = [
            i
            for i, (_, (n_rows, n_buckets)) in enumerate(layers)
            if n_buckets == 1 and n_rows > rows_per_bucket
        ]
        if len(layers) >= MAX_LAYERS:
            start_candidates += [
                i for i in range(MAX_LAYERS) if sizes[i] <= sum(sizes[i + 1 :])
            ]
            start_candidates.append(MAX_LAYERS - 2)
        if start_candidates:
            start_idx = min(start_candidates)
            merged_df = self._merged(
                dict(layers[start_idx:]), StructType.fromJson(notes["schema"])
            )
            bucketing = Bucketing.for_rows(
                self._spark, self._read_by, sum(sizes[start_idx:])
            )
            self._add(dict(layers[:start_idx]), merged_df, bucketing, {})

    def _add(
        self, layers: Layers, df: DataFrame, bucketing: Bucketing, notes: dict
    ) -> str:
        notes = self.notes | notes | {"schema": df.schema.jsonValue()}
        observation = Observation()
        with self._output.publish(**notes) as version:
            bucketing.write(
                df.observe(observation, F.count("*").alias("n")), version.path
            )
            version.notes["layers"] = layers | {
                version.name: (observation.get["n"], bucketing.n_buckets)
            }
        return version.path

    def _merged(
        self, layers: Layers, schema: StructType, lookup_df: DataFrame | None = None
    ) -> DataFrame:
        def read_layer(name: str) -> DataFrame:
            bucketing = Bucketing(self._read_by, layers[name][1])
            df = bucketing.read(
                self._spark, f"{self._output.folder}/{name}", schema, lookup_df
            )
            if lookup_df is None:
                return df
            # Null-safe join keys allow AQE to split skewed partitions.
            keys_df = lookup_df.select(
                *(F.col(key).alias(f"_{key}") for key in self._read_by)
            )
            join_condition = [
                F.col(key).eqNullSafe(F.col(f"_{key}")) for key in self._read_by
            ]
            return df.join(keys_df.distinct(), join_condition, "left_semi")

        base_df, *delta_dfs = map(read_layer, layers)
        if not delta_dfs:
            return base_df
        latest_df = delta_dfs[0] if len(delta_dfs) == 1 else self._newest(delta_dfs)
        return (
            base_df.join(latest_df, self._keys, "left_anti")
            .unionByName(latest_df)
            .select(*schema.names)
        )

    def _newest(self, delta_dfs: list[DataFrame]) -> DataFrame:
        indexed_dfs = (
            df.withColumn("_layer", F.lit(i)) for i, df in enumerate(delta_dfs)
        )
        latest_row = F.max_by(F.struct(*delta_dfs[0].columns), "_layer").alias("latest")
        return (
            reduce(DataFrame.union, indexed_dfs)
            .groupBy(*self._keys)
            .agg(latest_row)
            .select("latest.*")
        )

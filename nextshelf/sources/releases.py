"""Publish tables at fixed paths for tools that do not support versioned output folders.

A release is first fully staged and committed under ``_releases``. Its tables are then renamed into
place one by one, and the tables they replace are archived::

    handover/train.parquet                                  the latest release
    handover/_releases/v2-9f1c07aa/replaced/train.parquet   the table replaced by release 2

A path therefore never holds a partial table or rows from two releases. It is briefly missing
between the two renames; this gap is longer on object stores, where a rename is a copy.
"""

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from nextshelf.sources import files
from nextshelf.sources.tables import table_path, write_tables
from nextshelf.sources.versions import VersionedOutput

# Marks a table as part of a release. Parquet readers skip names that start with an underscore.
RELEASE_MARKER = "_RELEASE"


class Releases:
    """A single-writer release folder. Unrelated files in it are left untouched."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder)
        self._history = VersionedOutput(spark, posixpath.join(folder, "_releases"))

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish each table as ``NAME.parquet``; return DataFrames valid until the next release.

        Raises ``ValueError`` if a target path holds anything other than an earlier release.
        """
        self.finish()
        paths = {name: self._own_path(name) for name in tables}
        with self._history.publish(tables=list(tables)) as version:
            write_tables(tables, version.path)
            for name in tables:
                marker_path = f"{table_path(version.path, name)}/{RELEASE_MARKER}"
                files.create_text(self._spark, marker_path, version.name)
        self.finish()
        return {name: self._spark.read.parquet(path) for name, path in paths.items()}

    def finish(self) -> None:
        """Move any remaining staged tables of the last committed release into place."""
        version = self._history.current()
        for name in version.notes["tables"] if version else ():
            staging_path = table_path(version.path, name)
            if not files.exists(self._spark, staging_path):
                continue
            path = self._own_path(name)
            if files.exists(self._spark, path):
                files.rename(
                    self._spark, path, table_path(f"{version.path}/replaced", name)
                )
            files.rename(self._spark, staging_path, path)

    def _own_path(self, name: str) -> str:
        path = table_path(self._folder, name)
        if files.exists(self._spark, path) and not files.exists(
            self._spark, f"{path}/{RELEASE_MARKER}"
        ):
            raise ValueError(
                f"{path} is not from an earlier release; choose another folder"
            )
        return path

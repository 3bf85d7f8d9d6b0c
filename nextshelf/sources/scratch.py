"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss and gives the optimiser accurate
size statistics. This is the only module that deletes data, and it deletes only its own folders.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.sources import files
from nextshelf.sources.tables import write_table_with_metrics, write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("enclosing_folder", default=None)
_scope_broadcasts: ContextVar[list[Broadcast]] = ContextVar("enclosed_broadcasts")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    if (
        configured_folder := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return configured_folder
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_folder = Path(tempfile.mkdtemp(prefix="nextshelf-")).as_uri()
    _remove_at_exit(spark, temp_folder)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def _remove_at_exit(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def _get_or_create_run_folder(spark: SparkSession) -> str:
    """Return this application's subfolder, created on first use and deleted on exit."""
    checkpoint_folder = get_checkpoint_folder(spark).rstrip("/")
    run_key = spark.sparkContext.applicationId, checkpoint_folder
    with _run_folders_lock:
        if run_key not in _run_folders:
            folder = f"{checkpoint_folder}/nextshelf-{uuid.uuid4().hex}"
            _remove_at_exit(spark, folder)
            _run_folders[run_key] = folder
        return _run_folders[run_key]


class ScratchFolder:
    """A unique temporary path, deleted no later than application exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = f"{_scope_folder.get() or _get_or_create_run_folder(spark)}/{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def discard(self) -> None:
        fs, hadoop_path = files.get_filesystem_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


class ScratchTable(ScratchFolder):
    """A materialized DataFrame, with its row count and other metrics observed during the write."""

    def __init__(self, rows: DataFrame, **metrics: Column):
        super().__init__(rows.sparkSession)
        self.rows, self.measures = write_table_with_metrics(
            rows, self.path, count=F.count("*"), **metrics
        )
        self.count: int = self.measures["count"]


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage so later steps can reuse them without recomputation."""
    return write_table(rows, ScratchFolder(rows.sparkSession).path)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each action instead of waiting for garbage collection.

    A job that materializes every step then only needs disk space for its largest shuffle.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value``. The caller is responsible for checking its size."""
    broadcast_var = spark.sparkContext.broadcast(value)
    _scope_broadcasts.get([]).append(broadcast_var)
    return broadcast_var


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Clean up the scratch tables and broadcasts created in the block when it exits."""
    folder, broadcasts = ScratchFolder(spark), []
    tokens = _scope_folder.set(folder.path), _scope_broadcasts.set(broadcasts)
    try:
        yield
    finally:
        for token in tokens:
            token.var.reset(token)
        for broadcast_var in broadcasts:
            broadcast_var.destroy()
        folder.discard()

"""Versioned output folders with atomic commits.

A run writes all its tables to a new subfolder, then adds a numbered commit record pointing to it::

    splits/_versions/2.json        the highest number is the current version
    splits/v2-9f1c07aa/train.parquet

Readers therefore see the old tables or the new ones, never a mix, and nothing is overwritten.
"""

import json
import logging
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from nextshelf.sources import files

logger = logging.getLogger(__name__)

VERSION_NAME = re.compile(r"v(?P<number>\d+)-[0-9a-f]{8}")


@dataclass(frozen=True)
class Version:
    """One run's output subfolder, with the run's metadata in ``notes``."""

    number: int
    path: str
    notes: dict

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)


class VersionedOutput:
    """A versioned folder that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def current(self) -> Version | None:
        """Return the latest published version, if any."""
        number = self._last_number()
        if number == 0:
            return None
        record = json.loads(files.read_text(self.spark, self._record(number)))
        return Version(number, f"{self.folder}/{record['folder']}", record["notes"])

    @contextmanager
    def publish(self, **notes) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        number = self._last_number() + 1
        version = Version(
            number, f"{self.folder}/v{number}-{uuid.uuid4().hex[:8]}", notes
        )
        yield version
        record = json.dumps({"folder": version.name, "notes": version.notes}, indent=2)
        files.create_text(self.spark, self._record(number), record)
        logger.info("published %s", version.path)

    def was_made_from(self, inputs: dict) -> bool:
        """Return whether the current version was built from ``inputs``, so a rerun can reuse it."""
        current = self.current()
        return current is not None and current.notes.get("inputs") == json.loads(
            json.dumps(inputs)
        )

    def superseded(self) -> list[str]:
        """List version folders, excluding the current one, its ``layers`` and in-flight writes."""
        current = self.current()
        if current is None:
            return []
        in_use = {current.name, *current.notes.get("layers", ())}
        names = set(files.glob_names(self.spark, f"{self.folder}/v*")) - in_use
        matches = filter(None, map(VERSION_NAME.fullmatch, sorted(names)))
        return [
            f"{self.folder}/{m[0]}"
            for m in matches
            if int(m["number"]) <= current.number
        ]

    def _record(self, number: int) -> str:
        return f"{self.folder}/_versions/{number}.json"

    def _last_number(self) -> int:
        """Find the latest version by exponential search; consecutive numbering avoids a listing."""
        last, stride = 0, 1
        while stride:
            if files.exists(self.spark, self._record(last + stride)):
                last, stride = last + stride, stride * 2
            else:
                stride //= 2
        return last


def resolve_data_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to the physical location of its current data.

    ``path`` may be an output folder, a table in one (``splits/train.parquet``) or any plain path.
    """
    path = str(path).rstrip("/")
    if current := VersionedOutput(spark, path).current():
        return current.path
    parent, name = posixpath.split(path)
    if (
        parent
        and not files.exists(spark, path)
        and (current := VersionedOutput(spark, parent).current())
    ):
        return f"{current.path}/{name}"
    return path

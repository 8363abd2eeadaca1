"""Versioned snapshots for atomically replacing an artifact, such as a model, so it is never missing or partial."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from trackloom.sources.filesystem import (
    list_child_names,
    write_text_atomically,
    iter_committed_folders,
    read_text,
)

_MANIFEST = "_edition.json"


class Snapshot(NamedTuple):
    """A committed snapshot's folder and manifest."""

    folder: str
    manifest: dict[str, Any]


@dataclass(frozen=True)
class SnapshotStore:
    """A single-writer store of numbered snapshots under `root`. The latest committed snapshot is current.

    Earlier snapshots are immutable, so in-flight reads can finish and a failure before the commit has no effect.
    """

    spark: SparkSession
    root: str

    def draft(self) -> str:
        """Return the path to write the next snapshot to."""
        latest_name = max(
            list_child_names(self.spark, self.root, "[0-9]*"), default="0"
        )
        return f"{self.root}/{int(latest_name.split('_')[0]) + 1:09d}_{uuid4().hex[:8]}"

    def commit(
        self, snapshot_path: str, manifest: Mapping[str, Any] | None = None
    ) -> None:
        """Make a fully written snapshot current by atomically writing its manifest."""
        write_text_atomically(
            self.spark,
            f"{snapshot_path}/{_MANIFEST}",
            json.dumps(manifest or {}, indent=2),
        )

    def exists(self) -> bool:
        """Return whether any snapshot has been committed."""
        return any(iter_committed_folders(self.spark, self.root, _MANIFEST))

    def current(self) -> Snapshot:
        """Return the latest committed snapshot."""
        for name in iter_committed_folders(self.spark, self.root, _MANIFEST):
            folder = f"{self.root}/{name}"
            return Snapshot(
                folder, json.loads(read_text(self.spark, f"{folder}/{_MANIFEST}"))
            )
        raise FileNotFoundError(f"nothing has been written to the end in {self.root}")

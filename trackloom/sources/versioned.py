"""A versioned Parquet table that supports reads during updates on a plain file system."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from dataclasses import dataclass, field
from functools import reduce
from itertools import takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from trackloom.sources.filesystem import (
    SUCCESS_MARKER_OPTIONS,
    OwnFolder,
    list_child_names,
    exists,
    write_text,
)
from trackloom.sources.tables import create_empty_df

# Group versions into parent folders by number, so finding the live ones only lists a few small folders at any scale.
VERSIONS_PER_SHELF = 256


class _Version(NamedTuple):
    """A folder covering versions `first` through `number`. Tier 0 holds a single change set."""

    folder: str
    number: int
    first: int
    tier: int
    label: str


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table with the given `schema`, stored in numbered version folders under `root`.

    Overwriting a folder that the same job reads causes data loss. Each write therefore goes to a new
    folder and is committed by a success marker, so an interrupted write always leaves the
    previous version readable.

    `combine` reduces rows from multiple versions to one per key; without it, changes are appended.
    Use `merge` instead when the order of changes matters. It takes the base rows and the changes,
    tagged with a `version` number column, and returns the merged rows.
    Once `max_changes` change sets accumulate, they are compacted into one folder: together with the rest
    of the table if `combine` or `merge` is set, and otherwise into a higher tier, which is compacted in turn.
    This keeps the number of live folders small and the cost of most updates proportional to their size.
    """

    spark: SparkSession
    root: str
    schema: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    max_changes: int = 16
    merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    _written: dict[str, OwnFolder] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return any(self._live())

    def last_label(self) -> str | None:
        """Return the label of the latest committed version, or None if there is none."""
        return next((version.label for version in self._live()), None)

    def read(self) -> DataFrame:
        """Read the current snapshot, valid until the second compaction from now. A missing table reads as empty."""
        return self._read(list(self._live()))

    def replace(
        self, rows: DataFrame, label: str = "all", after: Future | None = None
    ) -> None:
        """Replace the table's contents with `rows`, which may be derived from `read()`.

        The rows are written immediately. If `after` is given, they are committed only once that future succeeds.
        """
        self._write(rows, label, first=1, tier=1, after=after)

    def add(
        self,
        changes: DataFrame,
        once_as: str | None = None,
        after: Future | None = None,
    ) -> None:
        """Apply `changes`, unless the idempotency key `once_as` matches the latest version's label.

        As in `replace`, if `after` is given, the changes are committed only once that future succeeds.
        """
        if once_as and once_as == self.last_label():
            return
        self._write(changes, once_as or "unnamed", after=after)
        live_versions = list(self._live())
        if self._due(live_versions):
            self._expire(live_versions)
        while to_compact := self._due(live_versions):
            self._write(
                self._read(to_compact),
                to_compact[0].label,
                to_compact[-1].first,
                to_compact[0].tier + 1,
            )
            live_versions = list(self._live())

    def _due(self, live_versions: list[_Version]) -> list[_Version]:
        """Return the versions that are due for compaction."""
        same_tier = list(
            takewhile(
                lambda version: version.tier == live_versions[0].tier, live_versions
            )
        )
        if len(same_tier) < self.max_changes:
            return []
        return live_versions if self.combine or self.merge else same_tier

    def _expire(self, live_versions: list[_Version]) -> None:
        """Delete folders superseded by an earlier compaction, but only those written by this instance."""
        for folder in self._written.keys() - {
            version.folder for version in live_versions
        }:
            self._written.pop(folder).remove()

    def _live(self) -> Iterator[_Version]:
        """Yield the versions that make up the current snapshot, newest first."""
        cutoff = math.inf
        for subdir in list_child_names(self.spark, self.root, "[0-9]*"):
            for name in (
                list_child_names(self.spark, f"{self.root}/{subdir}", "[0-9]*")
                if int(subdir) < cutoff
                else ()
            ):
                *numeric_parts, _attempt_id, label = name.split("_", 4)
                version = _Version(
                    f"{self.root}/{subdir}/{name}", *map(int, numeric_parts), label
                )
                if version.number < cutoff and exists(
                    self.spark, f"{version.folder}/_SUCCESS"
                ):
                    yield version
                    cutoff = version.first
            if cutoff == 1:
                return

    def _read(self, versions: list[_Version]) -> DataFrame:
        if not versions:
            return create_empty_df(self.spark, self.schema)
        if self.merge and versions[0].tier == 0:
            deltas = [version for version in versions if version.tier == 0]
            change_dfs = [
                self._scan([version]).selectExpr("*", f"{version.number} AS version")
                for version in deltas
            ]
            base_df = self._read(versions[len(deltas) :])
            return self.merge(
                base_df, reduce(DataFrame.unionByName, change_dfs)
            ).select(base_df.columns)
        df = self._scan(versions)
        if self.combine and versions[0].tier == 0:
            return self.combine(df).select(df.columns)
        return df

    def _scan(self, versions: list[_Version]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *[version.folder for version in versions]
        )

    def _write(
        self,
        rows: DataFrame,
        label: str,
        first: int | None = None,
        tier: int = 0,
        after: Future | None = None,
    ) -> None:
        number = next((version.number for version in self._live()), 0) + 1
        parent = f"{self.root}/{number - number % VERSIONS_PER_SHELF:09d}"
        folder = OwnFolder(
            self.spark,
            f"{parent}/{number:09d}_{first or number}_{tier}_{uuid4().hex[:8]}_{label}",
        )
        self._written[folder.path] = folder
        rows.write.options(
            **dict.fromkeys(SUCCESS_MARKER_OPTIONS, after is None)
        ).parquet(folder.path, mode="append")
        if after:
            after.result()
            write_text(self.spark, f"{folder.path}/_SUCCESS", "")

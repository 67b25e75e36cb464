"""Tables whose partitions change together or not at all."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

# A change holds ``rows`` rows at most and stands in for all earlier ones numbered ``since`` or above.
LOG_SCHEMA = "number bigint, part int, folder string, rows bigint, since bigint"


class SwitchedTable:
    """A table in a folder, partitioned by an integer column and changed in single steps.

    New contents of partitions are written beside the old ones; one small log file
    then switches the table over to them. A job that stops at any point so leaves
    the table as it was before the change or as it is after, and a reader never
    sees half a change. One job may write at a time. Contents that were switched
    away from stay on disk for readers that still use them; :meth:`folders` names
    those in use.

    A change either replaces partitions or adds to them. Added rows lie beside the
    older ones until as many have come that writing all of them anew pays
    (:meth:`recent`), so a row is rewritten about as often as the table doubles,
    however many changes there are.
    """

    def __init__(self, spark: SparkSession, path: str, column: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.column = column

    def changes(self) -> list[Row]:
        """The changes in use, oldest first; a partition has few, each larger than all later ones."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        later = Window.partitionBy("part").orderBy(F.desc("number")).rowsBetween(Window.unboundedPreceding, -1)
        replaced_from = F.min(F.coalesce("since", F.lit(0))).over(later)
        in_use = log.withColumn("replaced_from", replaced_from).filter("replaced_from IS NULL OR replaced_from > number")
        return sorted(in_use.drop("replaced_from").collect(), key=lambda change: change.number)

    def _folder(self, change: Row) -> str:
        return f"{self.path}/data/{change.folder}/{self.column}={change.part}"

    def folders(self) -> dict[int, list[str]]:
        """The folders that hold the current contents of each partition, oldest first."""
        found: dict[int, list[str]] = {}
        for change in self.changes():
            found.setdefault(change.part, []).append(self._folder(change))
        return found

    def read(self, parts: Iterable[int] | None = None) -> DataFrame | None:
        """Current rows of the given partitions, or of all; None if there are none."""
        wanted = None if parts is None else set(parts)
        return self.read_changes(c for c in self.changes() if wanted is None or c.part in wanted)

    def read_changes(self, changes: Iterable[Row]) -> DataFrame | None:
        """Rows of the given changes; None if there are none."""
        found = [self._folder(c) for c in changes]
        if not found:
            return None
        return self.spark.read.option("basePath", f"{self.path}/data").parquet(*found).drop("change")

    def recent(self, sizes: dict[int, int]) -> list[Row]:
        """The changes that new rows, so many for each partition, should be written anew with.

        These are the newest ones, as long as the next is less than half as large again
        as everything after it.
        """
        total, full, found = dict(sizes), set(), []
        for change in reversed(self.changes()):
            part = change.part
            if part not in total or part in full:
                continue
            if change.rows is None or change.rows >= 1.5 * total[part]:
                full.add(part)
                continue
            total[part] += change.rows
            found.append(change)
        return found

    def replace(self, rows: DataFrame, parts: Iterable[int]) -> None:
        """Make ``rows`` the contents of ``parts``, each of which must have rows."""
        self._switch(self._write(rows), [(p, None, 0) for p in parts])

    def add(self, rows: DataFrame, sizes: dict[int, int], merged: Iterable[Row] = ()) -> None:
        """Add ``rows`` to the partitions in ``sizes``, each of which must have rows.

        ``merged`` are the changes from :meth:`recent` that ``rows`` hold as well and
        stand in for; ``sizes`` does not count them.
        """
        total, since = dict(sizes), {}
        for change in merged:
            total[change.part] += change.rows
            since[change.part] = min(change.number, since.get(change.part, change.number))
        self._switch(self._write(rows), [(p, n, since.get(p)) for p, n in total.items()])

    def _write(self, rows: DataFrame) -> str:
        folder = f"change=c{uuid.uuid4().hex}"
        rows.write.partitionBy(self.column).parquet(f"{self.path}/data/{folder}")
        return folder

    def _switch(self, folder: str, parts: Iterable[tuple[int, int | None, int | None]]) -> None:
        """Log the change: each partition with its number of rows and the oldest change replaced (None: none)."""
        number = max((c.number for c in self.changes()), default=0) + 1
        changes = [(number, part, folder, rows, number if since is None else since) for part, rows, since in parts]
        # A single file appears in one step, so all partitions switch together.
        self.spark.createDataFrame(changes, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

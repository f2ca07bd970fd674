"""The warehouse store: bronze, silver and gold layers of Parquet tables under one root.

A refresh never touches stored rows. It writes a new copy of a table into a folder of its own,
``<root>/<layer>/<table>/<version>``, and publishes it by creating the empty file
``<root>/_published/<version>``. The newest published copy of a table is the current one, so:

* a failed or interrupted refresh leaves the previous rows readable;
* rerunning a refresh replaces rows and never adds them;
* tables written under one version, such as the gold relations, become current together;
* later sessions see the same tables, and ``register()`` exposes them as ``<layer>.<table>``.

Streams add rows to a table by versions that only hold more rows; a table is then its newest full
copy and the additions since. One writer works on a warehouse at a time.
"""

from __future__ import annotations

import threading
import time
import uuid
from bisect import insort
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spokewise.sources import storage
from spokewise.sources.schemas import AUDIT_DDL, published_columns

PUBLISHED = "_published"
# Between a version's name and the key of what it adds.
_ADDS = "+"
# Folders written by this process; no others are ever removed.
_WRITTEN_HERE: set[str] = set()


@dataclass(frozen=True)
class Staged:
    """A written table that isn't published yet."""

    layer: str
    name: str
    version: str
    row_count: int


class Warehouse:
    """Versioned Parquet tables under ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.errors: dict[tuple[str, str], Exception] = {}  # why a table's last refresh failed
        self._lock = threading.Lock()  # loads of several tables may publish concurrently
        self._frames: dict[tuple[str, ...], DataFrame] = {}
        self._published = set(storage.names(spark, f"{self.root}/{PUBLISHED}"))
        self._versions: dict[tuple[str, str], list[str]] = {}
        for layer in storage.names(spark, self.root):
            if layer.startswith("_"):
                continue
            for name in storage.names(spark, f"{self.root}/{layer}"):
                versions = [v for v in storage.names(spark, f"{self.root}/{layer}/{name}") if v in self._published]
                if versions:
                    self._versions[(layer, name)] = versions

    # -- reading -----------------------------------------------------------------
    def has(self, layer: str, name: str) -> bool:
        return (layer, name) in self._versions

    def tables(self) -> list[tuple[str, str]]:
        return sorted(self._versions)

    def _folder(self, layer: str, name: str, version: str) -> str:
        return f"{self.root}/{layer}/{name}/{version}"

    def _full_copies(self, layer: str, name: str) -> list[int]:
        """Where full copies stand in the list of a table's versions."""
        return [i for i, version in enumerate(self._versions.get((layer, name), [])) if _ADDS not in version]

    def folders(self, layer: str, name: str) -> list[str]:
        """Folders of the current rows: the newest full copy and what was added since."""
        if not self.has(layer, name):
            raise KeyError(f"{layer}.{name} has not been published in {self.root}")
        newest = (self._full_copies(layer, name) or [0])[-1]
        return [self._folder(layer, name, version) for version in self._versions[(layer, name)][newest:]]

    def read(self, layer: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """The current rows. Stored versions never change, so the resolved relation (file listing
        and schema) is kept and reused by later reads."""
        key = tuple(self.folders(layer, name))
        frame = self._frames.get(key)
        if frame is None:
            frame = self._frames[key] = self.spark.read.parquet(*key)
        return frame.select(*columns) if columns else frame

    def row_count(self, layer: str, name: str) -> int:
        """Number of current rows (from the files' footers); 0 for a table that doesn't exist."""
        return self.read(layer, name).count() if self.has(layer, name) else 0

    # -- writing -----------------------------------------------------------------
    def new_version(self, key: str = "") -> str:
        """Name for a version; with a ``key`` its tables add rows to what is stored."""
        return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}{_ADDS + key if key else ''}"

    def stage(self, layer: str, name: str, df: DataFrame, version: str | None = None) -> Staged | None:
        """Write the rows of ``df`` as a version of ``layer.name`` that nobody sees yet.

        Returns None if the write fails; the reason is then kept in ``errors``.
        """
        self.errors.pop((layer, name), None)
        version = version or self.new_version()
        folder = self._folder(layer, name, version)
        observation = Observation(f"{layer}_{name}_{uuid.uuid4().hex[:8]}")
        try:
            _WRITTEN_HERE.add(folder)
            df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("compression", "zstd").parquet(folder)
            return Staged(layer, name, version, int(observation.get["rows"]))
        except Exception as error:  # the previous version stays published
            self.errors[(layer, name)] = error
            return None

    def read_staged(self, staged: Staged) -> DataFrame:
        return self.spark.read.parquet(self._folder(staged.layer, staged.name, staged.version))

    def publish(self, staged: Sequence[Staged]) -> list[tuple]:
        """Make written tables of one version current, all at once; returns their audit rows."""
        (version,) = {table.version for table in staged}
        storage.create_marker(self.spark, f"{self.root}/{PUBLISHED}/{version}")
        with self._lock:
            self._published.add(version)
            for table in staged:
                insort(self._versions.setdefault((table.layer, table.name), []), version)
        return [(table.layer, table.name, "ok", table.row_count) for table in staged]

    def added(self, key: str) -> bool:
        """Whether rows were added under this key before, in any session."""
        return any(version.endswith(_ADDS + key) for version in self._published)

    def failed(self, layer: str, name: str) -> tuple:
        """Audit row of a table that keeps the rows it had."""
        return (layer, name, "failed", self.row_count(layer, name))

    def replace(self, layer: str, name: str, df: DataFrame) -> tuple:
        """Full refresh of ``layer.name`` with the rows of ``df``.

        Returns the audit row ``(layer, table_name, status, row_count)``: 'ok' and the new
        count, or 'failed' and the count of the rows still published.
        """
        staged = self.stage(layer, name, df)
        return self.publish([staged])[0] if staged else self.failed(layer, name)

    # -- old copies ----------------------------------------------------------------
    def copies(self, layer: str, name: str) -> int:
        """Number of complete copies in storage, the current one included."""
        return len(self._full_copies(layer, name))

    def remove_superseded(self, copies_kept: int = 1, tables: Sequence[tuple[str, str]] | None = None) -> list[str]:
        """Delete superseded copies of the given tables (default: all), keeping the newest ``copies_kept``.

        Only folders that this process wrote are deleted; copies of earlier runs stay, and
        :meth:`superseded` names them. Current rows are never touched, so the clean-up may stop
        anywhere. Plans made over a deleted copy can no longer run.
        """
        removed = []
        for layer, name, version in self.superseded(copies_kept, tables):
            folder = self._folder(layer, name, version)
            if folder in _WRITTEN_HERE:
                storage.remove(self.spark, folder)
                _WRITTEN_HERE.discard(folder)
                self._versions[(layer, name)].remove(version)
                removed.append(folder)
        return removed

    def superseded(self, copies_kept: int = 1, tables: Sequence[tuple[str, str]] | None = None) -> list[tuple[str, str, str]]:
        """``(layer, table, version)`` of what is no longer needed, oldest first."""
        if copies_kept < 1:
            raise ValueError("the current copy is always kept")
        found = []
        for layer, name in self.tables() if tables is None else tables:
            full = self._full_copies(layer, name)
            if len(full) > copies_kept:
                found += [(layer, name, version) for version in self._versions[(layer, name)][: full[-copies_kept]]]
        return found

    # -- catalog -----------------------------------------------------------------
    def register(self, layer: str | None = None, name: str | None = None) -> None:
        """Expose current tables (of one layer, or one table of it) as views ``<layer>.<table>`` with their declared columns.

        A view is replaced in one catalog operation, so readers by name see the old rows or the new.
        """
        for held, table in self.tables():
            if layer not in (None, held) or name not in (None, table):
                continue
            columns = ", ".join(f"`{column}`" for column in published_columns(held, table)) or "*"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {held} LOCATION '{self.root}/_catalog/{held}.db'")
            parts = [f"SELECT {columns} FROM parquet.`{folder}`" for folder in self.folders(held, table)]
            self.spark.sql(f"CREATE OR REPLACE VIEW {held}.{table} AS {' UNION ALL '.join(parts)}")

    def audit(self, rows: list[tuple]) -> DataFrame:
        """Audit rows as a DataFrame with the columns ``layer, table_name, status, row_count``."""
        return self.spark.createDataFrame(rows, AUDIT_DDL)

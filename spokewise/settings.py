"""Session-level settings: the reporting date and the shared folder for written tables."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import SparkSession

# Reports and cleansing rules that depend on "now" (future birth dates, customer age,
# recency) use one reporting instant so that every job of a run agrees and reruns are
# reproducible. Override per call with ``as_of=...`` or per session with this conf key.
AS_OF_CONF = "spokewise.asOf"
DEFAULT_AS_OF = dt.datetime(2025, 7, 1)

# Folder for the warehouse layers and intermediate tables. When unset, the session's
# checkpoint folder (``spark.checkpoint.dir``) is used, which on a cluster is shared storage.
WAREHOUSE_CONF = "spokewise.warehouse.dir"


def resolve_as_of(spark: SparkSession, as_of: dt.datetime | dt.date | str | None = None) -> dt.datetime:
    """Return the reporting instant: the argument, else the session conf, else the default."""
    value = as_of if as_of is not None else spark.conf.get(AS_OF_CONF, None)
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def shared_dir(spark: SparkSession) -> str:
    """Folder all executors can read and write, taken from the session.

    The checkpoint folder the cluster names in ``spark.checkpoint.dir`` is used. Only a
    local-mode session without one gets a fresh private folder; on a cluster a missing
    setting is an error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokewise-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for warehouses built by the jobs: ``spokewise.warehouse.dir`` if set, else
    a folder under the configured checkpoint folder (shared by later applications), else
    under this application's checkpoint folder."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/") + "/spokewise-warehouse"
    return shared_dir(spark) + "/warehouse"

"""Layer loads: feeds -> bronze -> silver -> gold, each step isolated per table.

Every step refreshes its tables through the warehouse store (new version, published only
after a successful write), so a failed table keeps its previous rows while the others
still load, and a stopped run can simply be started again. Each step returns audit rows
``(layer, table_name, status, row_count)``, and stores them with the reasons of failures
(:func:`load_report`).
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.plans import cleansing
from spokewise.plans.analysis import customer_report
from spokewise.plans.star import Star, dim_customers, dim_product, fact_sales
from spokewise.sources import schemas
from spokewise.sources.csv_feeds import feed_path, read_csv_feed, split_csv_feed
from spokewise.sources.warehouse import Staged, Warehouse

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
# Where each layer's last load is reported, with the reasons of failures.
AUDIT = "audit"
# Lines that a load set aside, one table per feed.
QUARANTINE = "quarantine"
QUARANTINE_DDL = "table_name string, column_name string, value string, raw_line string"
REPORT_DDL = f"{schemas.AUDIT_DDL}, error string"


def concurrently(tasks: dict[str, Callable[[], tuple]], workers: int = 6) -> dict[str, tuple]:
    """Run independent table loads as concurrent Spark jobs (one driver thread each), so
    small tables do not leave the cluster idle while a large one loads; results by name."""
    with ThreadPoolExecutor(max_workers=min(workers, max(len(tasks), 1))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def read_layer(warehouse: Warehouse, layer: str, table: str) -> DataFrame:
    """A stored table with its declared columns only (storage-only columns dropped)."""
    return warehouse.read(layer, table, schemas.published_columns(layer, table))


# -- bronze --------------------------------------------------------------------------------
def load_bronze(warehouse: Warehouse, feed_dir: str, one_line_feeds: Collection[str] = ()) -> DataFrame:
    """Full refresh of the six bronze tables from ``<feed_dir>/<feed>.csv``.

    A feed with a value that does not parse as its column type fails alone and its bronze
    table keeps its previous rows. ``one_line_feeds`` names feeds whose text never holds line
    breaks: Spark splits their files over many tasks. The large files of other feeds are first
    searched for such breaks, and are read by one task each only if there are any.
    """
    def load(feed: str) -> Callable[[], tuple]:
        def run() -> tuple:
            try:
                path, ddl = feed_path(feed_dir, feed), schemas.BRONZE_DDL[feed]
                df = read_csv_feed(warehouse.spark, path, ddl, multi_line=feed not in one_line_feeds)
            except AnalysisException as error:  # the feed wasn't delivered
                warehouse.errors[(BRONZE, feed)] = error
                return warehouse.failed(BRONZE, feed)
            return warehouse.replace(BRONZE, feed, df)
        return run

    results = concurrently({feed: load(feed) for feed in schemas.FEEDS})
    return _finished(warehouse, BRONZE, [results[feed] for feed in schemas.FEEDS])


def load_readable_lines(warehouse: Warehouse, feed_dir: str, one_line_feeds: Collection[str] = ()) -> DataFrame:
    """Full refresh of the six bronze tables in which unreadable lines don't stop a feed.

    They are set aside with the reason (:func:`quarantine`). A feed's bronze table and its set-aside
    lines become current together, so they always add up to the lines of one delivery.
    """
    def load(feed: str) -> Callable[[], tuple]:
        def run() -> tuple:
            try:
                path, ddl = feed_path(feed_dir, feed), schemas.BRONZE_DDL[feed]
                readable, rejected = split_csv_feed(warehouse.spark, path, ddl, multi_line=feed not in one_line_feeds)
            except AnalysisException as error:  # the feed wasn't delivered
                warehouse.errors[(BRONZE, feed)] = error
                return warehouse.failed(BRONZE, feed)
            version = warehouse.new_version()
            staged = [warehouse.stage(BRONZE, feed, readable, version), warehouse.stage(QUARANTINE, feed, rejected, version)]
            return warehouse.publish(staged)[0] if all(staged) else warehouse.failed(BRONZE, feed)
        return run

    results = concurrently({feed: load(feed) for feed in schemas.FEEDS})
    return _finished(warehouse, BRONZE, [results[feed] for feed in schemas.FEEDS])


def quarantine(warehouse: Warehouse) -> DataFrame:
    """The lines that the last load of each feed set aside, with the field that could not be read."""
    def delivery(layer: str, name: str) -> str:
        return warehouse.folders(layer, name)[0].rsplit("/", 1)[-1]

    # A later load that read the whole feed has left its set-aside lines behind.
    held = [name for layer, name in warehouse.tables() if layer == QUARANTINE and delivery(layer, name) == delivery(BRONZE, name)]
    rows = [warehouse.read(QUARANTINE, name).select(F.lit(name).alias("table_name"), "*") for name in held]
    return reduce(DataFrame.unionByName, rows, warehouse.spark.createDataFrame([], QUARANTINE_DDL))


def _finished(warehouse: Warehouse, layer: str, rows: list[tuple], register: bool = True) -> DataFrame:
    """The audit rows of a step, which is also stored together with the reasons of failures."""
    reasons = [(*row, failure_reason(warehouse.errors.get(row[:2])) if row[2] == "failed" else None) for row in rows]
    report = warehouse.spark.createDataFrame(reasons, REPORT_DDL).coalesce(1)
    warehouse.replace(AUDIT, f"{layer}_load", report)
    if register:
        warehouse.register(layer)
    return warehouse.audit(rows)


def failure_reason(error: BaseException | None) -> str:
    """The innermost message of an error, which names the rejected value."""
    if error is None:
        return "its input has not been loaded"
    message = str(error)
    causes = re.findall(r"(?:unparsable|impossible) [^\n]*", message)
    return causes[-1] if causes else message.strip().split("\n")[0] or type(error).__name__


def load_report(warehouse: Warehouse) -> DataFrame:
    """What the last load of each layer did: status, current rows and reason of failure per table.

    It is stored in the warehouse, so it outlives the process that ran the load.
    """
    steps = [warehouse.read(AUDIT, name) for layer, name in warehouse.tables() if layer == AUDIT]
    return reduce(DataFrame.unionByName, steps, warehouse.spark.createDataFrame([], REPORT_DDL))


# -- silver --------------------------------------------------------------------------------
SILVER_JOBS = {
    schemas.CRM_CUST_INFO: cleansing.clean_customers,
    schemas.CRM_PRD_INFO: cleansing.clean_products,
    schemas.CRM_SALES_DETAILS: cleansing.clean_sales,
    schemas.ERP_CUST_AZ12: cleansing.clean_demographics,
    schemas.ERP_LOC_A101: cleansing.clean_locations,
    schemas.ERP_PX_CAT_G1V2: cleansing.clean_categories,
}


def load_silver(
    warehouse: Warehouse,
    as_of: dt.datetime,
    bronze: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Rebuild the six silver tables, every row stamped with the one load instant ``as_of``.

    ``bronze`` supplies the bronze tables directly (for example Parquet feeds); by default
    they are read from the warehouse. A table whose job fails (say an impossible sales
    date) keeps its previous rows; the run itself does not fail.
    """
    def load(table: str) -> Callable[[], tuple]:
        def run() -> tuple:
            try:
                source = bronze[table] if bronze is not None else read_layer(warehouse, BRONZE, table)
            except KeyError as error:  # no bronze table yet
                warehouse.errors[(SILVER, table)] = error
                return warehouse.failed(SILVER, table)
            return warehouse.replace(SILVER, table, SILVER_JOBS[table](source, as_of))
        return run

    results = concurrently({table: load(table) for table in SILVER_JOBS})
    return _finished(warehouse, SILVER, [results[table] for table in SILVER_JOBS])


def silver_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {table: read_layer(warehouse, SILVER, table) for table in schemas.FEEDS}


# -- gold ----------------------------------------------------------------------------------
def read_star(warehouse: Warehouse) -> Star:
    """The published gold star schema."""
    return Star(
        customers=warehouse.read(GOLD, schemas.DIM_CUSTOMERS),
        products=warehouse.read(GOLD, schemas.DIM_PRODUCT),
        sales=warehouse.read(GOLD, schemas.FACT_SALES),
    )


def publish_gold(warehouse: Warehouse, as_of: dt.datetime, with_report: bool = True, register: bool = True) -> DataFrame:
    """Build ``dim_customers``, ``dim_product``, ``fact_sales`` and ``customer_report`` from the
    silver tables and publish them as one set.

    Surrogate keys are numbered anew on every build, so relations of different builds don't fit
    together: if any relation fails, all of them keep their previous content.
    """
    staged: dict[str, Staged] = {}
    version = warehouse.new_version()

    def build(name: str, plan: Callable[[], DataFrame]) -> None:
        try:
            written = warehouse.stage(GOLD, name, plan(), version)
        except Exception as error:  # missing or broken inputs
            warehouse.errors[(GOLD, name)] = error
            written = None
        if written:
            staged[name] = written

    def silver(table: str) -> DataFrame:
        return read_layer(warehouse, SILVER, table)

    def built(name: str) -> DataFrame:
        return warehouse.read_staged(staged[name])

    # The two dimensions are independent; the fact needs both, the report needs all three.
    concurrently({
        schemas.DIM_CUSTOMERS: lambda: build(schemas.DIM_CUSTOMERS, lambda: dim_customers(
            silver(schemas.CRM_CUST_INFO), silver(schemas.ERP_CUST_AZ12), silver(schemas.ERP_LOC_A101))),
        schemas.DIM_PRODUCT: lambda: build(schemas.DIM_PRODUCT, lambda: dim_product(
            silver(schemas.CRM_PRD_INFO), silver(schemas.ERP_PX_CAT_G1V2))),
    })
    build(schemas.FACT_SALES, lambda: fact_sales(
        silver(schemas.CRM_SALES_DETAILS), built(schemas.DIM_PRODUCT), built(schemas.DIM_CUSTOMERS)))
    names = [schemas.DIM_CUSTOMERS, schemas.DIM_PRODUCT, schemas.FACT_SALES]
    if with_report:
        build(schemas.CUSTOMER_REPORT, lambda: customer_report(
            Star(*(built(name) for name in names)), as_of))
        names.append(schemas.CUSTOMER_REPORT)
    if len(staged) == len(names):
        return _finished(warehouse, GOLD, warehouse.publish([staged[name] for name in names]), register)
    return _finished(warehouse, GOLD, [warehouse.failed(GOLD, name) for name in names], register)


# -- the whole refresh -----------------------------------------------------------------------
def refresh_warehouse(warehouse: Warehouse, feed_dir: str, as_of: dt.datetime, one_line_feeds: Collection[str] = ()) -> DataFrame:
    """Bronze load, silver load and gold publication in order, each running even if an
    earlier table failed; returns the audit rows of all three layers."""
    bronze = load_bronze(warehouse, feed_dir, one_line_feeds)
    silver = load_silver(warehouse, as_of)
    gold = publish_gold(warehouse, as_of)
    return bronze.unionByName(silver).unionByName(gold)


def table_inventory(warehouse: Warehouse) -> DataFrame:
    """Every published relation of the three layers with its kind and row count."""
    rows = [
        (layer, name, "stored table", warehouse.row_count(layer, name))
        for layer, name in warehouse.tables()
        if layer in (BRONZE, SILVER, GOLD)
    ]
    return warehouse.spark.createDataFrame(rows, "layer string, table_name string, table_type string, row_count bigint")


def remove_old_versions(warehouse: Warehouse, copies_kept: int = 1) -> DataFrame:
    """Free the storage of superseded table copies that loads, streams and reports of this run left behind.

    Keeps the newest ``copies_kept`` copies of every table. Returns ``layer``, ``table_name``,
    ``copies_left`` and ``row_count`` of each bronze, silver and gold relation. Copies from earlier
    runs are not deleted; ``Warehouse.superseded`` lists them for the storage's own clean-up.
    """
    warehouse.remove_superseded(copies_kept)
    rows = [
        (layer, name, warehouse.copies(layer, name), warehouse.row_count(layer, name))
        for layer, name in warehouse.tables()
        if layer in (BRONZE, SILVER, GOLD)
    ]
    return warehouse.spark.createDataFrame(rows, "layer string, table_name string, copies_left bigint, row_count bigint")


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Attach to the warehouse under ``root`` and expose its tables by name."""
    warehouse = Warehouse(spark, root)
    warehouse.register()
    return warehouse

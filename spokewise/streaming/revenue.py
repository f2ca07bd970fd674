"""Running revenue per order year over the sales feed read as a stream.

Each arriving line is repaired by the silver sales rules and counted in the year of its
repaired order date. The aggregation keeps one state row per year and no watermark: a
line that arrives late (after lines with later dates) is still added to its year, and the
state stays as small as the number of years. Every micro-batch publishes the complete
current result as a new version of a warehouse table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokewise.plans.cleansing import repair_sales_columns
from spokewise.sources.warehouse import Warehouse

RESULT_LAYER = "gold"
RESULT_TABLE = "stream_revenue_by_year"
# Every micro-batch stores each partition of the state anew, and the state is one row per year.
STATE_PARTITIONS = 4


def revenue_by_year(sales_lines: DataFrame) -> DataFrame:
    """Per year of the repaired order date: repaired revenue and line count (undated lines
    are left out). Works on a batch or a streaming DataFrame of raw sales lines."""
    repaired = sales_lines.select(*repair_sales_columns(strict_dates=True))
    dated = repaired.filter(F.col("sls_order_dt").isNotNull())
    return dated.groupBy(F.year("sls_order_dt").cast("int").alias("order_year")).agg(
        F.sum("sls_sales").alias("total_sales"), F.count(F.lit(1)).alias("order_lines")
    )


def start_revenue_by_year(
    sales_stream: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the running result in ``gold.stream_revenue_by_year`` of ``warehouse``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        status = warehouse.replace(RESULT_LAYER, RESULT_TABLE, batch)
        if status[2] != "ok":
            # Fail the micro-batch: the stream restarts from its checkpoint and retries it.
            raise RuntimeError(f"publishing micro-batch {batch_id} failed") from warehouse.errors.get(
                (RESULT_LAYER, RESULT_TABLE)
            )
        # The last but one copy stays for whoever is reading it.
        warehouse.remove_superseded(copies_kept=2, tables=[(RESULT_LAYER, RESULT_TABLE)])

    writer = (
        revenue_by_year(sales_stream).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    # The query keeps the settings it was started with.
    settings, partitions = sales_stream.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = settings.get(partitions)
    settings.set(partitions, str(min(int(before), STATE_PARTITIONS)))
    try:
        return writer.start()
    finally:
        settings.set(partitions, before)


def read_revenue_by_year(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(RESULT_LAYER, RESULT_TABLE)

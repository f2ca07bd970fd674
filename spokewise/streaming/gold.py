"""Sales lines carried from a stream through bronze and silver into the stored sales fact.

Each micro-batch is added to three tables: the raw lines to bronze, the repaired ones to silver and
the ones with their product key and customer to the fact. The three are published together under the
number of the batch, so a batch that is repeated after a stop is either known and skipped, or none of
it is visible yet and it is written anew. Lines are never lost and never counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokewise.plans import cleansing, star
from spokewise.plans.loading import BRONZE, GOLD, SILVER
from spokewise.sources import schemas
from spokewise.sources.warehouse import Warehouse

SALES = schemas.CRM_SALES_DETAILS


def add_sales_lines(warehouse: Warehouse, lines: DataFrame, key: str, as_of: dt.datetime) -> bool:
    """Add raw sales lines to the bronze, silver and gold sales tables, once per ``key``.

    The stored dimensions give product keys and customers. Returns False if the lines of this key
    were added before. A failure leaves all three tables as they were and is raised.
    """
    if warehouse.added(key):
        return False
    version = warehouse.new_version(key)
    written = []

    def write(layer: str, table: str, rows: DataFrame) -> DataFrame:
        staged = warehouse.stage(layer, table, rows, version)
        if staged is None:
            raise RuntimeError(f"lines {key} could not be added to {layer}.{table}") from warehouse.errors[(layer, table)]
        written.append(staged)
        return warehouse.read_staged(staged)

    raw = write(BRONZE, SALES, lines)
    repaired = write(SILVER, SALES, cleansing.clean_sales(raw, as_of))
    products, customers = (warehouse.read(GOLD, name) for name in (schemas.DIM_PRODUCT, schemas.DIM_CUSTOMERS))
    write(GOLD, schemas.FACT_SALES, star.fact_sales(repaired, products, customers))
    warehouse.publish(written)
    return True


def start_sales_to_gold(
    sales_stream: DataFrame, warehouse: Warehouse, checkpoint: str, as_of: dt.datetime, available_now: bool = True
) -> StreamingQuery:
    """Start adding the lines of ``sales_stream`` (see ``ingest.feed_stream``) to a loaded warehouse.

    Progress lives in ``checkpoint``. A later silver load keeps the streamed lines, as they are part
    of bronze; a later bronze load replaces them with its feed, as it does with all rows.
    """

    exposed: set[str] = set()

    def add(batch: DataFrame, batch_id: int) -> None:
        # The query's own id stays the same over restarts and is new for a new checkpoint.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        if add_sales_lines(warehouse, batch, f"{query}-{batch_id}", as_of):
            for layer, table in ((BRONZE, SALES), (SILVER, SALES), (GOLD, schemas.FACT_SALES)):
                # The other tables don't change while the stream runs.
                warehouse.register(layer, table if layer in exposed else None)
                exposed.add(layer)

    writer = sales_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()

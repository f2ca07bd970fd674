"""Streaming ingestion survives a stop and restart; the running revenue keeps late lines."""

import os
from spokewise.sources.schemas import BRONZE_DDL
from spokewise.sources.warehouse import Warehouse
from spokewise.streaming import ingest, revenue

HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price\n"


def land(folder, name, lines):
    """One feed file of made-up sales lines."""
    os.makedirs(f"{folder}/{name}", exist_ok=True)
    with open(f"{folder}/{name}/part.csv", "w") as fh:
        fh.write(HEADER + "".join(lines))


def test_ingest_resumes_without_loss_or_repeats(spark, scratch):
    base = scratch.replace("file:", "")
    landing, bronze, checkpoint = f"{base}/landing", f"{base}/bronze", f"{base}/checkpoint"
    land(landing, "a", ["SO1,P-1,1,20240102,0,0,10,1,10\n", "SO1,P-1,1,20240102,0,0,10,1,10\n"])
    land(landing, "b", ['SO2,"P,2",2,20230101,0,0,5,1,5\n'])
    ingest.start_feed_ingest(spark, f"{landing}/*/*.csv", bronze, checkpoint, max_files_per_trigger=1).awaitTermination()
    assert ingest.read_ingested(spark, bronze).count() == 3
    land(landing, "c", ["SO3,P-3,,20220101,0,0,,2,4\n"])
    ingest.start_feed_ingest(spark, f"{landing}/*/*.csv", bronze, checkpoint, max_files_per_trigger=1).awaitTermination()
    rows = ingest.read_ingested(spark, bronze).collect()
    assert sorted(r.sls_ord_num for r in rows) == ["SO1", "SO1", "SO2", "SO3"]
    assert [r.sls_prd_key for r in rows if r.sls_ord_num == "SO2"] == ["P,2"]


def test_running_revenue_counts_late_lines(spark, scratch):
    base = scratch.replace("file:", "")
    landing = f"{base}/landing"
    land(landing, "a", ["SO1,P-1,1,20240105,0,0,10,1,10\n"])
    land(landing, "b", ["SO0,P-1,1,20230105,0,0,7,1,7\n", "SO9,P-1,1,0,0,0,7,1,7\n"])  # late line, undated line
    land(landing, "c", ["SO2,P-1,1,20240107,0,0,-3,1,3\n"])  # amount repaired to 3
    stream = ingest.feed_stream(spark, f"{landing}/*/*.csv", "crm_sales_details", max_files_per_trigger=1)
    warehouse = Warehouse(spark, f"{scratch}/wh")
    revenue.start_revenue_by_year(stream, warehouse, f"{base}/checkpoint").awaitTermination()
    got = sorted(tuple(r) for r in revenue.read_revenue_by_year(warehouse).collect())
    assert got == [(2023, 7, 1), (2024, 13, 2)]

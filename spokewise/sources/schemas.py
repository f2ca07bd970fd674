"""Declared schemas of the six feeds (bronze) and of the cleansed silver tables.

The feeds' schemas are fixed, never inferred. Every column is nullable and nothing is
unique: feeds repeat rows and keys. Integer ids are ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import types as T

CRM_CUST_INFO = "crm_cust_info"
CRM_PRD_INFO = "crm_prd_info"
CRM_SALES_DETAILS = "crm_sales_details"
ERP_CUST_AZ12 = "erp_cust_az12"
ERP_LOC_A101 = "erp_loc_a101"
ERP_PX_CAT_G1V2 = "erp_px_cat_g1v2"

# Load order of the feeds: the three CRM feeds, then the three ERP feeds.
FEEDS = (CRM_CUST_INFO, CRM_PRD_INFO, CRM_SALES_DETAILS, ERP_CUST_AZ12, ERP_LOC_A101, ERP_PX_CAT_G1V2)

BRONZE_DDL = {
    CRM_CUST_INFO: "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_gndr string, cst_create_date date",
    CRM_PRD_INFO: "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
    "prd_start_dt date, prd_end_dt date",
    CRM_SALES_DETAILS: "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
    "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int",
    ERP_CUST_AZ12: "cid string, bdate date, gen string",
    ERP_LOC_A101: "cid string, cntry string",
    ERP_PX_CAT_G1V2: "id string, cat string, subcat string, maintenance string",
}

SILVER_DDL = {
    CRM_CUST_INFO: BRONZE_DDL[CRM_CUST_INFO] + ", dwh_creation_date timestamp_ntz",
    CRM_PRD_INFO: "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
    "prd_line string, prd_start_dt date, prd_end_dt date, dwh_creation_date timestamp_ntz",
    CRM_SALES_DETAILS: "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
    "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
    "dwh_creation_date timestamp_ntz",
    ERP_CUST_AZ12: BRONZE_DDL[ERP_CUST_AZ12] + ", dwh_creation_date timestamp_ntz",
    ERP_LOC_A101: BRONZE_DDL[ERP_LOC_A101] + ", dwh_creation_date timestamp_ntz",
    ERP_PX_CAT_G1V2: BRONZE_DDL[ERP_PX_CAT_G1V2] + ", dwh_creation_date timestamp_ntz",
}

# Gold relations and the audit rows every load step returns.
DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCT = "dim_product"
FACT_SALES = "fact_sales"
CUSTOMER_REPORT = "customer_report"
GOLD_RELATIONS = (DIM_CUSTOMERS, DIM_PRODUCT, FACT_SALES, CUSTOMER_REPORT)

AUDIT_DDL = "layer string, table_name string, status string, row_count bigint"

# Change history of customers, kept beside the silver tables.
CUSTOMER_HISTORY = "customer_history"


def published_columns(layer: str, table: str) -> list[str]:
    """Declared columns of a bronze or silver table, without those that only storage needs; none if undeclared."""
    declared = {"bronze": BRONZE_DDL, "silver": SILVER_DDL}.get(layer, {}).get(table)
    return [field.name for field in struct(declared).fields] if declared else []


def struct(ddl: str) -> T.StructType:
    """Parse a DDL column list into a StructType (needs a running session)."""
    return T.DataType.fromDDL(ddl)


def bronze_schema(feed: str) -> T.StructType:
    return struct(BRONZE_DDL[feed])


def silver_schema(table: str) -> T.StructType:
    return struct(SILVER_DDL[table])

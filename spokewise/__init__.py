"""spokewise: a Spark-native sales warehouse for a bicycle retailer.

Six raw CRM and ERP feeds are loaded into typed bronze tables, cleansed into silver
tables, joined into a customer / product / sales star schema (gold) and analysed with
exploration queries, trend analyses and a per-customer report.

Layout:

* ``sources``   - feed schemas, CSV ingestion, reading feed tables, the versioned warehouse store
* ``functions`` - column expressions shared by the jobs (code maps, date and money arithmetic)
* ``operators`` - reusable DataFrame operators (latest record per key, validity ranges,
                  gap-free surrogate keys, column profiles, merges)
* ``plans``     - the jobs themselves: cleansing, star schema, exploration, analyses, loads
* ``streaming`` - Structured Streaming ingestion and running aggregates over the sales feed
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

"""Reading the six feeds when they arrive as Parquet tables (one folder or file per feed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.sources import schemas


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns in declared order, cast to the declared types."""
    fields = schemas.struct(ddl).fields
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def read_feed(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """One feed stored as ``<source_dir>/<feed>.parquet``, conformed to its declared schema."""
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{feed}.parquet")
    return conform(df, schemas.BRONZE_DDL[feed])


def read_feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All six feeds of a source folder, keyed by feed name."""
    return {feed: read_feed(spark, source_dir, feed) for feed in schemas.FEEDS}

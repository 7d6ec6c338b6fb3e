"""Ingest jobs for the CSV export: read the export's lines as records of text
fields, and load them as a typed table with a quarantine for bad records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import work_dir
from riskframe.sources.csv_lines import scan, typed_export
from riskframe.sources.tables import read_table


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every export file as 11 named text fields."""
    return scan(read_table(spark, data_dir, "csv_lines"))


def ingest_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records as a typed Parquet table; malformed ones to a quarantine table."""
    good, bad = typed_export(read_table(spark, data_dir, "csv_lines"))
    base = work_dir(spark, "ingest_csv_export", source=data_dir)
    good.write.mode("overwrite").parquet(base + "/transactions")
    bad.write.mode("overwrite").parquet(base + "/quarantine")
    return spark.read.parquet(base + "/transactions")

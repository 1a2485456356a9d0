"""Parquet tables read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table by name, with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))

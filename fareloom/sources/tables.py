"""The four input tables of a load, read from one folder."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class TripTables(NamedTuple):
    trips: DataFrame
    deliveries: DataFrame
    vendors: DataFrame
    payments: DataFrame


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str) -> TripTables:
    """Trip rows, the landing listing and both lookups under ``root``."""
    return TripTables(
        read_table(spark, root, "taxi_trips"),
        read_table(spark, root, "file_deliveries"),
        read_table(spark, root, "vendor_names"),
        read_table(spark, root, "payment_codes"),
    )

"""Column layouts of the trip file, the warehouse tables and the mart."""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 columns of a monthly trip file: (name in the file, warehouse name, type).
TRIP_COLUMNS: list[tuple[str, str, T.DataType]] = [
    ("VendorID", "vendor_id", T.IntegerType()),
    ("tpep_pickup_datetime", "tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", "tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", "passenger_count", T.LongType()),
    ("trip_distance", "trip_distance", T.DoubleType()),
    ("RatecodeID", "ratecode_id", T.LongType()),
    ("store_and_fwd_flag", "store_and_fwd_flag", T.StringType()),
    ("PULocationID", "pu_location_id", T.IntegerType()),
    ("DOLocationID", "do_location_id", T.IntegerType()),
    ("payment_type", "payment_type", T.LongType()),
    ("fare_amount", "fare_amount", T.DoubleType()),
    ("extra", "extra", T.DoubleType()),
    ("mta_tax", "mta_tax", T.DoubleType()),
    ("tip_amount", "tip_amount", T.DoubleType()),
    ("tolls_amount", "tolls_amount", T.DoubleType()),
    ("improvement_surcharge", "improvement_surcharge", T.DoubleType()),
    ("total_amount", "total_amount", T.DoubleType()),
    ("congestion_surcharge", "congestion_surcharge", T.DoubleType()),
    ("Airport_fee", "airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", "cbd_congestion_fee", T.DoubleType()),
]

TRIP_FIELDS = [name for name, _, _ in TRIP_COLUMNS]
WAREHOUSE_FIELDS = [name for _, name, _ in TRIP_COLUMNS]
RENAMES = {src: dst for src, dst, _ in TRIP_COLUMNS if src != dst}

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Fare components that make up total_amount.
AMOUNT_COMPONENTS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "Airport_fee",
    "cbd_congestion_fee",
]

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, _, t in TRIP_COLUMNS])
"""The fixed declaration clean files are read through."""

DELIVERED_TRIP_SCHEMA = T.StructType(
    TRIP_SCHEMA.fields + [T.StructField("delivery_id", T.LongType(), True)]
)
"""Trip rows as they land: the 20 file columns and the delivery they came in."""

LINEAGE_FIELDS = [
    T.StructField("source_file", T.StringType(), True),
    T.StructField("load_date", T.TimestampType(), True),
    T.StructField("partition_date", T.DateType(), True),
]

STAGING_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for _, n, t in TRIP_COLUMNS] + LINEAGE_FIELDS
)
"""Staging and fact tables: warehouse names, lineage and the file month."""

FACT_SCHEMA = STAGING_SCHEMA

DELIVERY_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("object_key", T.StringType(), True),
    T.StructField("delivered_at", T.TimestampType(), True),
    T.StructField("size_bytes", T.LongType(), True),
    T.StructField("codec", T.StringType(), True),
    T.StructField("etag", T.StringType(), True),
])

VENDOR_SCHEMA = T.StructType([
    T.StructField("vendor_id", T.IntegerType(), True),
    T.StructField("vendor_name", T.StringType(), True),
])

PAYMENT_SCHEMA = T.StructType([
    T.StructField("payment_type", T.LongType(), True),
    T.StructField("payment_type_desc", T.StringType(), True),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("dag_id", T.StringType(), True),
    T.StructField("run_id", T.StringType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("rows_loaded", T.LongType(), True),
    T.StructField("load_ts", T.TimestampType(), True),
])

MART_KEYS = ["pickup_date", "vendor_name", "payment_type_desc"]

MART_SCHEMA = T.StructType([
    T.StructField("partition_date", T.DateType(), True),
    T.StructField("pickup_date", T.DateType(), True),
    T.StructField("vendor_name", T.StringType(), True),
    T.StructField("payment_type_desc", T.StringType(), True),
    T.StructField("total_trips", T.LongType(), True),
    T.StructField("total_revenue", T.DoubleType(), True),
    T.StructField("avg_tip", T.DoubleType(), True),
    T.StructField("total_passengers", T.LongType(), True),
    T.StructField("load_timestamp", T.TimestampType(), True),
])

STORED_MART_SCHEMA = T.StructType(
    MART_SCHEMA.fields + [T.StructField("pickup_month", T.DateType(), True)]
)
"""The mart as stored: partitioned by file month, then by pickup month."""

UNKNOWN = "Unknown"
"""Label shown for a vendor or payment code without a lookup row."""

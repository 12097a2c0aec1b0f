"""Small hand-built trip rows and listings for tests."""

from __future__ import annotations

import datetime as dt

from fareloom.schemas import DELIVERED_TRIP_SCHEMA, DELIVERY_SCHEMA, PAYMENT_SCHEMA, VENDOR_SCHEMA

T = dt.datetime
UTC = dt.timezone.utc

# Made-up vendor and payment labels for the tests.
VENDORS = [(1, "Alpha Meters"), (2, "Beta Cabs"), (6, "Gamma Inc"), (7, "Delta")]
PAYMENTS = [(0, "Flex"), (1, "Credit card"), (2, "Cash"), (3, "No charge"),
            (4, "Dispute"), (5, "Unknown"), (6, "Voided trip")]


def trip(vendor, pickup, dropoff, passengers=1, payment=1, tip=1.0, total=10.0, delivery=1,
         pu=161, do=236, distance=1.0, fare=8.0):
    row = [None] * 21
    row[0], row[1], row[2], row[3], row[4] = vendor, pickup, dropoff, passengers, distance
    row[7], row[8], row[9], row[10] = pu, do, payment, fare
    row[13], row[16], row[20] = tip, total, delivery
    return tuple(row)


def listing_row(delivery_id, month, delivered, seq=0, codec="ZSTD"):
    name = f"tripdata_{month}_{seq:06d}.parquet"
    return (delivery_id, name, f"landing/{name}", delivered, 1000, codec, "0" * 32)


def frames(spark, trips, listing):
    return (spark.createDataFrame(trips, DELIVERED_TRIP_SCHEMA),
            spark.createDataFrame(listing, DELIVERY_SCHEMA),
            spark.createDataFrame(VENDORS, VENDOR_SCHEMA),
            spark.createDataFrame(PAYMENTS, PAYMENT_SCHEMA))


def edge_case_tables(spark, jan_trips=None):
    """The January/February edge-case load, with one superseded February delivery."""
    jan = jan_trips if jan_trips is not None else [
        trip(1, T(2026, 1, 5, 10), T(2026, 1, 5, 10, 20), 2, 1, 2.0, 20.0, 1),
        trip(1, T(2026, 1, 5, 11), T(2026, 1, 5, 11), None, 1, None, 10.0, 1),
        trip(2, T(2026, 1, 5, 12), T(2026, 1, 5, 11, 59), 1, 1, 1.0, 99.0, 1),
        trip(7, T(2025, 12, 31, 23, 55), T(2026, 1, 1, 0, 5), 1, 0, 0.0, 12.0, 1),
    ]
    feb = [
        trip(1, T(2026, 1, 31, 23, 58), T(2026, 2, 1, 0, 8), 1, 2, 0.0, 6.0, 2),
        trip(6, T(2026, 2, 2, 7), T(2026, 2, 2, 7, 30), 4, 1, 3.0, 30.0, 2),
        trip(6, T(2026, 2, 2, 7), T(2026, 2, 2, 7, 30), 4, 1, 3.0, 30.0, 2),
        trip(6, T(2026, 2, 2, 7), T(2026, 2, 2, 7, 30), 4, 1, 3.0, 1000.0, 3),
    ]
    listing = [listing_row(1, "2026-01", T(2026, 2, 3, tzinfo=UTC)),
               listing_row(3, "2026-02", T(2026, 3, 1, tzinfo=UTC)),
               listing_row(2, "2026-02", T(2026, 3, 9, tzinfo=UTC))]
    return frames(spark, jan + feb, listing)

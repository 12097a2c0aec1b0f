"""Relational database reads and writes through Spark's JDBC source.

The fact month is read with its month filter pushed to the database as a
typed predicate (no SQL text is interpolated) and can be split across
parallel readers on a numeric column.  Mart rows are appended in large
batches.  Connections are described by :class:`JdbcConnection`; secrets come
from the caller, never from this library.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.functions.months import normalise_month

DEFAULT_BATCH_SIZE = 100_000


@dataclass(frozen=True)
class JdbcConnection:
    """URL, driver class and credentials of one database."""

    url: str
    driver: str | None = None
    user: str | None = None
    password: str | None = None
    extra: dict = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        """Spark JDBC options; what is not given is left to the driver."""
        named = {"url": self.url, "driver": self.driver, "user": self.user, "password": self.password}
        return {k: str(v) for k, v in {**self.extra, **named}.items() if v is not None}

    def for_append(self) -> JdbcConnection:
        """The connection mart rows are appended through.

        Settings that were never filled in arrive as '' or 'None'.  Such a user
        is the database's 'default' one, who has no password to send.
        """
        def filled(value: str | None) -> str | None:
            return None if value in ("", "None") else value

        return replace(self, user=filled(self.user) or "default", password=filled(self.password))


@dataclass(frozen=True)
class Split:
    """Parallel read of a table on a numeric (or date) column in ``partitions`` ranges."""

    column: str
    lower: int | str
    upper: int | str
    partitions: int


def read_jdbc(spark: SparkSession, conn: JdbcConnection, table: str,
              split: Split | None = None, fetch_size: int = 10_000) -> DataFrame:
    """A whole database table; with ``split`` it is read by parallel range queries.

    Trip times come back as wall-clock ``timestamp_ntz`` (``preferTimestampNTZ``).
    """
    reader = spark.read.format("jdbc").options(**conn.options()).option("dbtable", table) \
        .option("fetchsize", fetch_size).option("preferTimestampNTZ", "true")
    if split is not None:
        reader = reader.options(partitionColumn=split.column, lowerBound=str(split.lower),
                                upperBound=str(split.upper), numPartitions=str(split.partitions))
    return reader.load()


def read_jdbc_month(spark: SparkSession, conn: JdbcConnection, table: str, month,
                    split: Split | None = None) -> DataFrame:
    """One file month of a fact table, filtered by the database.

    The ``partition_date`` predicate is a Catalyst filter, which the JDBC
    source pushes into each reader's ``WHERE`` clause.
    """
    m = normalise_month(month)
    return read_jdbc(spark, conn, table, split).where(F.col("partition_date") == F.lit(m))


def append_jdbc(df: DataFrame, conn: JdbcConnection, table: str,
                batch_size: int = DEFAULT_BATCH_SIZE, writers: int | None = None) -> None:
    """Append rows to a database table in batches of ``batch_size`` rows per insert.

    Only appends: rerunning adds the rows again, so the caller clears the
    target month first if the load must be repeatable.  ``writers`` caps the
    number of concurrent connections.
    """
    writer = df.write.format("jdbc").options(**conn.for_append().options()).option("dbtable", table) \
        .option("batchsize", batch_size).mode("append")
    if writers:
        writer = writer.option("numPartitions", writers)
    writer.save()

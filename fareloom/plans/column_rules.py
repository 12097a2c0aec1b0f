"""Which trip columns follow from others, and how often each month breaks those rules.

A rule says that trips equal in its determining columns are equal in one more column.  The search goes level by
level: no determining column, one, then two.  What a level finds proves many rules of the next one hopeless.  So does
each part of the trips: the breaches that its own rows cannot avoid add up, without any exchange of rows.  Only the
rules that are left are counted over all trips together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.operators.batches import codes
from fareloom.plans.drift import CODES, MEASURES
from fareloom.schemas import TRIP_FIELDS
from fareloom.sources.landing import current_trips
from fareloom.sources.tables import read_tables

COLUMNS = [c for c in TRIP_FIELDS if c in CODES + MEASURES]
RULE_SCHEMA = "determined_by string, column_name string, partition_date date, month_error double, total_error double"
PART_ROWS = 500_000
"""Trips that a task counts at once: larger parts prove more rules hopeless, smaller ones need less memory."""


class Rule(NamedTuple):
    """Trips equal in the columns ``by`` are equal in ``column``."""

    by: tuple[str, ...]
    column: str

    def shorter(self) -> list[Rule]:
        """The rules for the same column with one determining column fewer."""
        return [Rule(tuple(c for c in self.by if c != left_out), self.column) for left_out in self.by]


class Found(NamedTuple):
    """A rule's error, its number of distinct values, and the least error it can have with one more column."""

    error: float | None
    values: int
    least: dict[str, float]


def value_key(name: str) -> Column:
    """A 64-bit key of a column's value: nulls are equal, so are NaNs, and -0.0 is 0.0."""
    value = F.col(name) + F.lit(0.0) if name in MEASURES else F.col(name)
    return F.xxhash64(value, F.col(name).isNull()).alias(name)


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of about ``PART_ROWS`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= PART_ROWS:
            yield pa.Table.from_batches(held)
            held = []
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def row_numbers(part: pa.Table, sets: set[tuple[str, ...]]) -> dict[tuple[str, ...], np.ndarray]:
    """For each set of columns a number per row, counted from 0: the same for rows equal in all of them."""
    single = {c: codes(part[c]).astype("int64") for c in {c for columns in sets for c in columns}}
    found = {}
    for columns in sets:
        numbers = np.zeros(len(part), "int64")
        for c in columns:
            numbers = codes(pa.chunked_array([numbers * (single[c].max() + 1) + single[c]])).astype("int64")
        found[columns] = numbers
    return found


def fewest_breaks(groups: np.ndarray, values: np.ndarray) -> int:
    """Rows that differ from the commonest value of their group; both are numbered from 0."""
    width, height = int(values.max()) + 1, int(groups.max()) + 1
    pairs = groups * width + values
    if width * height <= 4 * len(pairs):
        return len(pairs) - int(np.bincount(pairs, minlength=width * height).reshape(height, width).max(axis=1).sum())
    pairs, n = np.unique(pairs, return_counts=True)
    starts = np.flatnonzero(np.diff(pairs // width, prepend=-1))
    return int(n.sum() - np.maximum.reduceat(n, starts).sum())


def least_errors(trips: DataFrame, rules: list[Rule]) -> dict[Rule, float]:
    """For each rule a share of all rows that must break it.

    Rows taken together break a rule at least as often as their parts do one by one, so the parts' breaches add up.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            numbers = row_numbers(part, {r.by for r in rules} | {(r.column,) for r in rules})
            yield pa.RecordBatch.from_pydict({
                "rule": pa.array(range(len(rules)), pa.int32()), "rows": pa.array([len(part)] * len(rules), pa.int64()),
                "breaks": pa.array([fewest_breaks(numbers[r.by], numbers[r.column,]) for r in rules], pa.int64())})

    found = trips.select(*map(value_key, COLUMNS)).mapInArrow(count, "rule int, rows long, breaks long") \
        .groupBy("rule").agg((F.sum("breaks") / F.sum("rows")).alias("least")).collect()
    return {rules[r["rule"]]: r["least"] for r in found}


def group_counts(trips: DataFrame, rules: list[Rule], *by: str) -> DataFrame:
    """Per rule and group of equal determining columns: ``n`` rows, ``most`` with the commonest value, ``values``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            numbers = row_numbers(part, {(*by, *r.by, r.column) for r in rules})
            keys = {c: part[c].to_numpy() for c in COLUMNS}
            for i, rule in enumerate(rules):
                number = numbers[*by, *rule.by, rule.column]
                n = np.bincount(number)
                row = np.empty(len(n), "int64")
                row[number] = np.arange(len(part))  # any row of each group with one value stands for the others
                equal = np.zeros(len(n), "int64")
                for c in rule.by:
                    equal = equal * 0x1E3779B97F4A7C15 + keys[c][row]  # the keys are hashes, and so is this
                yield pa.RecordBatch.from_pydict({
                    **{c: part[c].take(pa.array(row)).combine_chunks() for c in by}, "rule": pa.array(np.full(len(n), i, "int32")),
                    "equal": pa.array(equal), "value": pa.array(keys[rule.column][row]), "n": pa.array(n.astype("int64"))})

    rows = trips.select(*by, *map(value_key, COLUMNS))
    schema = ", ".join([*(f"{c} {rows.schema[c].dataType.simpleString()}" for c in by), "rule int, equal long, value long, n long"])
    return rows.mapInArrow(count, schema).groupBy(*by, "rule", "equal", "value").agg(F.sum("n").alias("n")) \
        .groupBy(*by, "rule", "equal").agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.count("*").alias("values"))


def error() -> Column:
    """Share of the rows beyond one per group that differ from their group's commonest value."""
    return F.try_divide(F.sum("n") - F.sum("most"), F.sum("n") - F.count("*"))


def measured(trips: DataFrame, rules: list[Rule], sizes: dict[str, int]) -> dict[Rule, Found]:
    """Count ``rules``; ``sizes`` has the number of distinct values of each column that may be added next.

    One more column with ``k`` values cuts a group into ``k`` at most, each with no more than ``most`` rows of one value.
    So at best ``k * most`` rows of the group keep to the longer rule.
    """
    kept = {c: F.sum(F.least("n", F.col("most") * k)) for c, k in sizes.items()}
    found = group_counts(trips, rules).groupBy("rule").agg(
        error().alias("error"), F.max("values").alias("values"), F.sum("n").alias("rows"),
        *[total.alias(f"kept_{c}") for c, total in kept.items()]).collect()
    return {rules[r["rule"]]: Found(r["error"], r["values"], {c: 1 - r[f"kept_{c}"] / r["rows"] for c in sizes})
            for r in found}


def hopeless(rule: Rule, known: dict[Rule, Found], most: float) -> bool:
    """Whether a shorter rule proves that ``rule`` errs in more than ``most`` of its rows."""
    return any(known[short].least.get(added, 0) > most
               for added, short in zip(rule.by, rule.shorter(), strict=True) if short in known)


def search(trips: DataFrame, max_error: float = 0.05, longest: int = 2) -> dict[Rule, float]:
    """Rules with an error of at most ``max_error`` and less than half that of every shorter rule.

    Rules that must err in more than ``2 * max_error`` of their rows are not counted: they are not listed, and any longer
    rule that may be listed beats them.  On the last level ``max_error`` is enough.  Where a shorter rule is never broken, the longer one is not either.
    """
    known = measured(trips, [Rule((), c) for c in COLUMNS], {})
    if not known:
        return {}
    sizes = {c: known[Rule((), c)].values for c in CODES}
    for level in range(1, longest + 1):
        rules = [Rule(by, c) for by in combinations([c for c in COLUMNS if c in CODES], level) for c in COLUMNS if c not in by]
        for rule in rules:
            if unbroken := [known[r] for r in rule.shorter() if r in known and not known[r].error]:
                known[rule] = unbroken[0]
        most = 2 * max_error if level < longest else max_error
        rules = [r for r in rules if r not in known and not hopeless(r, known, most)]
        least = least_errors(trips, rules) if rules else {}
        rules = [r for r in rules if least[r] <= most]
        if rules:
            known |= measured(trips, rules, sizes if level < longest else {})

    def beats_shorter(rule: Rule, found: Found) -> bool:
        before = [known[r].error for r in rule.shorter() if r in known]
        return all(e is not None and found.error < e / 2 for e in before)

    return {rule: found.error for rule, found in known.items()
            if found.error is not None and found.error <= max_error and beats_shorter(rule, found)}


def monthly_errors(trips: DataFrame, rules: dict[Rule, float]) -> DataFrame:
    """One row for each rule and file month: how often the month's trips break the rule, and how often all do."""
    spark = trips.sparkSession
    if not rules:
        return spark.createDataFrame([], RULE_SCHEMA)
    names = spark.createDataFrame([(i, ",".join(r.by), r.column, e) for i, (r, e) in enumerate(rules.items())],
                                  "rule int, determined_by string, column_name string, total_error double")
    return group_counts(trips, list(rules), "partition_date").groupBy("partition_date", "rule") \
        .agg(error().alias("month_error")).join(F.broadcast(names), "rule") \
        .select("determined_by", "column_name", "partition_date", "month_error", "total_error")


def column_rule_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules between the columns of all trips in force, with the share of rows that break them in each file month.

    A month whose error stands out from the others points to a fault in its feed.
    """
    t = read_tables(spark, tables_dir)
    trips = current_trips(t.trips, t.deliveries)
    return monthly_errors(trips, search(trips))

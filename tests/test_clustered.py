"""The clustered facts hold every row, and lookups open few files."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fareloom.plans.clustered import CLUSTERED_FACT_SQL, clustered_fact_write, clustered_facts, read_clustered
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_rare_zones_and_dates_are_in_few_blocks(spark, request, tmp_dir, tables):
    folder = request.getfixturevalue(tables)
    stored = clustered_fact_write(spark, folder, tmp_dir + "/facts")
    assert_same_rows(stored.drop("block"), CLUSTERED_FACT_SQL, folder)
    rows = [(r[0], r[1].date(), r[2]) for r in stored.select("pu_location_id", "tpep_pickup_datetime", "block").collect()]
    for column in (0, 1):
        ranges, sizes = {}, Counter(r[2] for r in rows)
        for r in rows:
            if r[column] is not None:
                low, high = ranges.get(r[2], (r[column], r[column]))
                ranges[r[2]] = min(low, r[column]), max(high, r[column])
        held = {value: sum(sizes[b] for b, (low, high) in ranges.items() if low <= value <= high)
                for value, n in Counter(r[column] for r in rows).items() if value is not None and n <= 0.02 * len(rows)}
        assert held and max(held.values()) <= 0.5 * len(rows)
    zone, date = next((r[0], r[1]) for r in rows if r[0] is not None)
    schema = clustered_facts(spark, folder).schema
    for wanted in ({"zone": zone}, {"date": date}, {"zone": zone, "date": date}):
        found = read_clustered(spark, tmp_dir + "/facts", schema, **wanted)
        assert found.count() == sum(wanted.get("zone", r[0]) == r[0] and wanted.get("date", r[1]) == r[1] for r in rows)
        assert len(found.inputFiles()) <= 0.5 * len(sizes)
    assert read_clustered(spark, tmp_dir + "/facts", schema, zone=-5).where(F.lit(True)).count() == 0

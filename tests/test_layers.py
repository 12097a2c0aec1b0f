"""The warehouse as named tables."""

from __future__ import annotations

from fareloom.plans import layers
from tests.oracle import assert_same_rows


def test_named_tables_hold_one_load_however_often_it_runs(spark, sf0001, odd):
    for tables in (sf0001, odd, odd):
        assert_same_rows(layers.create_layers(spark, tables), layers.CREATE_LAYERS_SQL, tables)
    assert dict(spark.table("detail.trips").dtypes)["tpep_pickup_datetime"] == "timestamp_ntz"


def test_creating_again_keeps_rows_and_reset_empties_the_facts_alone(spark, sf0001, tmp_dir):
    layers.create_layers(spark, sf0001)
    before = {name: spark.table(name).count() for name in layers.LAYERS}
    layers.create_tables(spark, tmp_dir)
    assert {name: spark.table(name).count() for name in layers.LAYERS} == before
    layers.create_tables(spark, tmp_dir, reset=True)
    assert {name: spark.table(name).count() for name in layers.LAYERS} == before | {"detail.trips": 0}

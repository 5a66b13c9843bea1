"""Loads move and compute rows only as often as they must."""

import pytest

from drydock.plans.loads import load_voyage_file
from drydock.schema import FACT, VOYAGE_FILE_FIELDS
from drydock.sources.warehouse import Warehouse, empty_warehouse

# made-up voyages: the second line repeats the first one's id
LINES = [
    (1, "7", "1/1/2020", "3/1/2020", "10,5", "2", "100", "500", "Gaivota", "ferry", "Ana", "40", "A", "f", "Porto", "Portugal"),
    (2, "7", "x", "3/1/2020", "10,5", "2", "100", "500", "Gaivota", "ferry", "Ana", "40", "A", "f", "Porto", "Portugal"),
    (3, " 8\t", "2/1/2020", "3/1/2020", "1e1", "3", "50", "500", "GAIVOTA ", "ferry", "Rui", "50", "B", "m", "Porto", "Portugal"),
]


@pytest.fixture
def plans(monkeypatch):
    """The plan of each intermediate table that a load stores, by name."""
    seen, stage = {}, Warehouse.stage

    def spy(self, df, name):
        seen[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return stage(self, df, name)

    monkeypatch.setattr(Warehouse, "stage", spy)
    return seen


def voyage_file(spark, folder):
    spark.createDataFrame(LINES, f"linha long, {', '.join(f'{c} string' for c in VOYAGE_FILE_FIELDS)}").write.parquet(f"{folder}/file")
    return spark.read.parquet(f"{folder}/file")


def test_empty_table_needs_no_join(spark, scratch):
    joined = spark.range(5).toDF("idviagem").join(empty_warehouse(spark, scratch).fact, "idviagem", "left_anti")
    assert "Join" not in joined._jdf.queryExecution().optimizedPlan().toString() and joined.count() == 5


def test_lines_already_loaded_are_not_moved(spark, scratch, plans):
    lines = voyage_file(spark, scratch)
    once = load_voyage_file(empty_warehouse(spark, f"{scratch}/wh"), lines).warehouse
    assert "Join" in plans["lines"]
    twice = load_voyage_file(once, lines).warehouse
    assert "Relation" not in plans["lines"].replace("LocalRelation", "")
    assert sorted(r.idviagem for r in twice.fact.collect()) == [7, 8]


def test_keys_of_members_are_reduced_once(spark, scratch, plans):
    loaded = load_voyage_file(empty_warehouse(spark, f"{scratch}/wh"), voyage_file(spark, scratch)).warehouse
    assert all("min_by" not in plans[name] for name in ("vessels", "skippers", "locations"))
    assert [loaded.read(t).count() for t in ("d_barco", "d_condutor", "d_localizacao")] == [1, 2, 1]


def test_files_to_rewrite_come_with_their_number_of_rows(spark, scratch):
    wh = load_voyage_file(empty_warehouse(spark, f"{scratch}/wh"), voyage_file(spark, scratch)).warehouse
    found = wh.files_with(FACT, spark.createDataFrame([(8,), (7,), (9,)], "idviagem long"), "idviagem")
    assert sum(found.values()) == 2

"""Steps that hold their rows in memory get more tasks as tables grow."""

from pyspark.sql import functions as F

from drydock.operators import facts
from drydock.operators.integrity import foreign_key_report
from drydock.plans.source_reports import source_dangling_references
from drydock.schema import DIMENSION_TABLES, FACT, SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS
from drydock.sources.tables import SOURCE_TABLE_NAMES, SourceTables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dangling_references_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(facts, "ROWS_PER_TASK", 10)
    empty = {t: spark.createDataFrame([], SOURCE_SCHEMAS[t]) for t in SOURCE_TABLE_NAMES}
    voyages = spark.range(50).select(*[(F.col("id") if f.name == "idviagem" else F.lit(None)).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS["viagem"].fields])
    fees = spark.range(120).select(*[(F.floor(F.col("id") / 2) if f.name == "viagem_idviagem" else F.lit(None)).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS["taxas"].fields])
    found = source_dangling_references(SourceTables(**{**empty, "viagem": voyages, "taxas": fees}))
    assert plan(found).count(", 11), REPARTITION_BY_NUM") == 2
    assert {tuple(r) for r in found.collect()} == {("taxas.viagem", v, 2) for v in range(50, 60)}


def test_references_are_counted_before_they_meet_members(spark):
    rows = spark.range(60).select(*[(F.col("id") % 3).cast(f.dataType).alias(f.name) for f in WAREHOUSE_SCHEMAS[FACT].fields])
    members = {t: spark.range(2).select(*[(F.lit(None) if i else F.col("id")).cast(f.dataType).alias(f.name) for i, f in enumerate(WAREHOUSE_SCHEMAS[t].fields)]) for t in DIMENSION_TABLES}
    found = foreign_key_report(rows, members)
    shown = plan(found)
    assert shown.index("SortMergeJoin") < shown.index("HashAggregate")
    assert {(r.valor, r.factos) for r in found.collect()} == {(2, 20)} and found.count() == 5

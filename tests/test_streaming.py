"""Streaming aggregates over files arriving one after another."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from drydock.operators import facts
from drydock.plans.loads import enrich
from drydock.schema import DIMENSION_TABLES, FACT, FILE_SCHEMAS, SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS
from drydock.sources import warehouse
from drydock.sources.warehouse import empty_warehouse, open_warehouse
from drydock.streaming.aggregates import container_totals_from_partials, stream_container_totals, stream_daily_departures
from drydock.streaming.loads import stream_conditions


def test_late_voyage_updates_a_past_day(spark, scratch):
    schema = SOURCE_SCHEMAS["viagem"]
    day = dt.datetime(2024, 3, 1, 10, 0)
    first = [(1, day, None, "concluida", 1, 2, 3, 4), (2, day + dt.timedelta(days=40), None, "aberta", 1, 2, 3, 4)]
    late = [(3, day, None, "Concluida ", 1, 2, 3, 4), (4, None, None, None, 1, 2, 3, 4)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{scratch}/in/a")
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(f"{scratch}/in/b")
    out = stream_daily_departures(spark, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/ck")
    got = {r.data: (r.partidas, r.concluidas) for r in out.collect()}
    assert got == {dt.date(2024, 3, 1): (2, 2), dt.date(2024, 4, 10): (1, 0)}


def test_container_totals_over_batches(spark, scratch):
    schema = SOURCE_SCHEMAS["contentores"]
    a = [(1, 7, Decimal(100)), (1, 7, Decimal(100)), (2, 7, None)]
    b = [(1, 7, Decimal(50)), (3, 8, None)]
    spark.createDataFrame(a, schema).coalesce(1).write.parquet(f"{scratch}/c/a")
    spark.createDataFrame(b, schema).coalesce(1).write.parquet(f"{scratch}/c/b")
    out = stream_container_totals(spark, f"{scratch}/c/*", f"{scratch}/t", f"{scratch}/k")
    got = {r.viagem_idviagem: (r.linhas, r.num_contentores, float(r.peso)) for r in out.collect()}
    assert got == {7: (4, 2, 250.0), 8: (1, 1, 0.0)}


def test_conditions_streams_merge_every_batch(spark, scratch):
    # Two streams with checkpoints of their own, into one warehouse of one fact.
    wh = empty_warehouse(spark, f"{scratch}/wh")
    fact = spark.createDataFrame([(1,)], "idviagem bigint")
    fact = fact.select("idviagem", *[F.lit(1).cast(f.dataType).alias(f.name) for f in WAREHOUSE_SCHEMAS[FACT].fields[1:]])
    members = {t: spark.range(1).select(*[F.lit(1).cast(f.dataType).alias(f.name) if i == 0 else F.lit(None).cast(f.dataType).alias(f.name)
                                          for i, f in enumerate(WAREHOUSE_SCHEMAS[t].fields)]) for t in DIMENSION_TABLES}
    wh.commit(appends={FACT: fact, **members})
    for name, label, distance in (("a", "calmo", "100"), ("b", "agitado", "200,5")):
        line = [tuple({"linha": 1, "id_viagem": "1", "estado_mar": label, "distancia_km": distance}[c] for c in FILE_SCHEMAS["condicoes_csv"].fieldNames())]
        spark.createDataFrame(line, FILE_SCHEMAS["condicoes_csv"]).coalesce(1).write.parquet(f"{scratch}/{name}")
        wh = stream_conditions(spark, f"{scratch}/{name}", f"{scratch}/wh", f"{scratch}/ck-{name}")
        assert float(wh.fact.first().distancia_km) == float(distance.replace(",", "."))


def test_commit_after_a_stop_before_the_manifest(spark, scratch, monkeypatch):
    fact = spark.range(1).select(*[F.lit(1).cast(f.dataType).alias(f.name) for f in WAREHOUSE_SCHEMAS[FACT].fields])
    with monkeypatch.context() as stopped:
        stopped.setattr(warehouse, "_write_manifest", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            empty_warehouse(spark, f"{scratch}/wh").commit(appends={FACT: fact})
    assert open_warehouse(spark, f"{scratch}/wh").commit(appends={FACT: fact}).fact.count() == 1


def test_a_small_batch_leaves_other_fact_files_alone(spark, scratch):
    wh = empty_warehouse(spark, f"{scratch}/wh")
    members = {t: spark.range(1).select(*[(F.lit(1) if i == 0 else F.lit(None)).cast(f.dataType).alias(f.name)
                                          for i, f in enumerate(WAREHOUSE_SCHEMAS[t].fields)]) for t in DIMENSION_TABLES}
    facts = spark.range(0, 40, 1, 4).select(F.col("id").alias("idviagem"), *[F.lit(1).cast(f.dataType).alias(f.name) for f in WAREHOUSE_SCHEMAS[FACT].fields[1:]])
    wh = wh.commit(appends={FACT: facts, **members}).commit(appends={FACT: facts.withColumn("idviagem", F.col("idviagem") + 100)})
    before = set(wh.fact.inputFiles())
    schema = FILE_SCHEMAS["condicoes_csv"]

    def conditions(ids):
        return spark.createDataFrame([tuple({"linha": i, "id_viagem": str(i), "estado_mar": "calmo", "distancia_km": "77"}[c] for c in schema.fieldNames()) for i in ids], schema)

    after = enrich(wh, conditions([3, 5, 999])).warehouse
    assert len(before - set(after.fact.inputFiles())) == 1 and len(before) == 8
    for state in (after, open_warehouse(spark, wh.root)):
        assert sorted(r.idviagem for r in state.fact.collect()) == [*range(40), *range(100, 140)]
        assert {r.idviagem for r in state.fact.where("distancia_km = 77").collect()} == {3, 5}
    again = enrich(after, conditions([4, 120])).warehouse
    assert {r.idviagem for r in again.fact.where("distancia_km = 77").collect()} == {3, 4, 5, 120} and again.fact.count() == 80
    assert set(enrich(again, conditions([999])).warehouse.fact.inputFiles()) == set(again.fact.inputFiles())


def test_container_totals_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(facts, "ROWS_PER_TASK", 10)
    partials = spark.range(300).selectExpr("id % 3 as viagem_idviagem", "id % 150 as idcontentor", "1L as linhas", "cast(2 as decimal(12,3)) as peso")
    totals = container_totals_from_partials(partials)
    assert ", 31), REPARTITION_BY_NUM" in totals._jdf.queryExecution().executedPlan().toString()
    assert {tuple(map(int, r)) for r in totals.collect()} == {(v, 100, 50, 200) for v in range(3)}

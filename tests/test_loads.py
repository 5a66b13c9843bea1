"""The three loads and reports over them, against the reference SQL."""

import os

import pytest

from drydock.plans import jobs, runs
from drydock.plans.sql import warehouse_sql as W
from tests.conftest import data_root, sf_dir
from tests.oracle import assert_same_rows

CASES = {
    "ETL_OPERATIONAL": runs.etl_operational,
    "ETL_OPERATIONAL_FANOUT": runs.etl_operational_fanout,
    "ETL_CSV": runs.etl_voyage_file,
    "ETL_CSV_AFTER_OPERATIONAL": runs.etl_voyage_file_after_operational,
    "ETL_CSV_WITH_KEY_FLOOR": runs.etl_voyage_file_with_key_floor,
    "ETL_ENRICH": runs.etl_enrich,
    "DIM_VESSEL_AFTER_LOADS": runs.vessels_after_loads,
    "DIM_SKIPPER_AFTER_LOADS": runs.skippers_after_loads,
    "DIM_LOCATION_AFTER_LOADS": runs.locations_after_loads,
    "DIM_DATE_AFTER_LOADS": runs.dates_after_loads,
    "STAGE_CONDITIONS": jobs.stage_conditions_file,
    "LOAD_SUMMARY": runs.load_summary,
    "VOYAGES_PER_YEAR": jobs.voyages_per_year,
    "RUNNING_VOYAGES_BY_MONTH": jobs.running_voyages_by_month,
    "SEA_STATE_PIVOT_BY_MONTH": jobs.sea_state_pivot_by_month,
    "GROWTH_FORECAST": jobs.growth_forecast,
    "CHECK_FOREIGN_KEYS": jobs.check_foreign_keys,
    "SEA_STATE_BY_ORIGIN_QUARTER": jobs.sea_state_by_origin_quarter,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name):
    folder = sf_dir("sf0.001")
    assert_same_rows(CASES[name](spark, folder), folder, getattr(W, name))


def test_rerun_changes_nothing(spark):
    folder = sf_dir("sf0.001")
    first = runs.after_conditions(spark, folder)
    second = runs.rerun(spark, folder)
    for table in ("f_viagem", "d_barco", "d_condutor", "d_localizacao", "d_tempo"):
        a, b = first.read(table), second.read(table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table
    reports = runs.load_reports(second).where("aplicadas > 0 AND carga != 'enrich'").collect()
    assert len(reports) == 2  # only the first pass applied rows


def test_warehouse_is_consistent(spark):
    folder = sf_dir("sf0.001")
    pk = jobs.check_primary_keys(spark, folder).where("chaves_nulas > 0 OR chaves_repetidas > 0")
    assert pk.count() == 0
    assert jobs.check_not_null(spark, folder).where("nulos > 0").count() == 0
    assert jobs.check_foreign_keys(spark, folder).count() == 0


def test_resumed_load_matches_reference_sql(spark):
    folder = sf_dir("sf0.001")
    assert_same_rows(runs.etl_voyage_file_resumed(spark, folder), folder, W.ETL_CSV_AFTER_OPERATIONAL)


@pytest.mark.parametrize("batch_lines,stops", [(15, (1, 4)), (10_000, (1,))])
def test_resumed_load_equals_uninterrupted_load(spark, batch_lines, stops):
    folder = sf_dir("sf0.001")
    whole = runs.after_file(spark, folder)
    resumed = runs.resumed(spark, folder, batch_lines, stops)
    for table in ("f_viagem", "d_barco", "d_condutor", "d_localizacao", "d_tempo"):
        a, b = whole.read(table), resumed.read(table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_recording_a_commit_runs_no_job(spark, scratch):
    from drydock.sources.warehouse import empty_warehouse, open_warehouse

    wh = empty_warehouse(spark, scratch)
    path = wh.write("f_viagem", wh.fact)
    spark.sparkContext.setJobGroup(scratch, "commits")
    try:
        for _ in range(3):
            wh = wh.commit_written({"f_viagem": (path,)}, label="é")
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup(scratch)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    reopened = open_warehouse(spark, scratch)
    assert (reopened.seq, reopened.tables, reopened.labels) == (3, wh.tables, ("é",))


def test_sea_state_prediction_covers_every_unenriched_fact(spark):
    folder = sf_dir("sf0.001")
    predicted = jobs.predict_sea_state(spark, folder)
    unenriched = runs.etl_enrich(spark, folder).where("distancia_km IS NULL").select("idviagem")
    ids = predicted.select("idviagem")
    assert ids.count() == unenriched.count()
    assert ids.exceptAll(unenriched).count() == 0
    assert predicted.where("estado_mar_previsto IS NULL OR estado_mar_previsto NOT BETWEEN 1 AND 5").count() == 0


@pytest.mark.parametrize("load", ["operational", "file"])
def test_load_with_bad_rows_writes_nothing(spark, scratch, load):
    from drydock.operators.integrity import IntegrityError
    from drydock.plans.loads import load_operational, load_voyage_file
    from drydock.sources.tables import read_sources, read_table
    from drydock.sources.warehouse import empty_warehouse, open_warehouse

    # The odd tables hold voyages without dates and file lines with empty fields.
    folder = os.path.join(data_root(), "odd")
    wh = empty_warehouse(spark, scratch)
    with pytest.raises(IntegrityError):
        if load == "operational":
            load_operational(wh, read_sources(spark, folder))
        else:
            load_voyage_file(wh, read_table(spark, folder, "viagens_csv"))
    reopened = open_warehouse(spark, scratch)
    assert reopened.seq == 0
    assert all(not paths for paths in reopened.tables.values())

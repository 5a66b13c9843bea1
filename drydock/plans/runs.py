"""Load scenarios over a folder of source tables.

The standard run loads an empty warehouse with the operational load, the
voyage file and the conditions file, in that order.  The state after each load
is a snapshot that reports read.  Every snapshot is built on demand, from the
one before it, and reads no other table than its own loads do.  It is then
shared until one of those tables changes (see ``table_version``).  Each one
writes a warehouse folder of its own under the shared checkpoint folder, so
nothing is overwritten.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drydock.plans.batched_loads import load_voyage_file_in_batches
from drydock.plans.first_use import member_first_use
from drydock.plans.fleet import daily_fleet_snapshot
from drydock.plans.key_repair import repair_key_collisions
from drydock.plans.loads import enrich, load_operational, load_reports, load_voyage_file
from drydock.plans.monthly_summary import read_summary, refresh_summary, store_summary
from drydock.plans.reconcile import facts_behind_source, refresh_changed_facts
from drydock.session import checkpoint_dir, ensure_checkpoint_dir, fresh_folder
from drydock.sources.tables import (
    LATER_ROWS_OF,
    SOURCE_TABLE_NAMES,
    read_grown_sources,
    read_sources,
    read_table,
    table_version,
)
from drydock.sources.warehouse import Warehouse, empty_warehouse, open_warehouse

# Keys minted by the file load come from this range under the key-floor run,
# far above any source id.
KEY_FLOOR = 1_000_000_000_000_000

WITH_FILE = (*SOURCE_TABLE_NAMES, "viagens_csv")
WITH_CONDITIONS = (*WITH_FILE, "condicoes_csv")
GROWN = (*SOURCE_TABLE_NAMES, *LATER_ROWS_OF)

_SNAPSHOTS: dict[tuple, Warehouse] = {}
_LOCK = threading.RLock()


def _snapshot(spark: SparkSession, folder: str, name: str, tables: tuple[str, ...],
              load: Callable[[Warehouse], Warehouse],
              base: Callable[[SparkSession, str], Warehouse] | None = None) -> Warehouse:
    """The warehouse that ``load`` makes of the snapshot ``base`` (or of an empty one).

    ``tables`` are all tables that it depends on, those of ``base`` included.
    """
    key = (name, folder, table_version(spark, folder, tables), checkpoint_dir(spark), spark.sparkContext.applicationId)
    with _LOCK:
        if key not in _SNAPSHOTS:
            ensure_checkpoint_dir(spark)
            root = fresh_folder(spark, "warehouses", name)
            start = base(spark, folder).clone_to(root) if base else empty_warehouse(spark, root)
            _SNAPSHOTS[key] = load(start)
        return _SNAPSHOTS[key]


def after_operational(spark: SparkSession, folder: str) -> Warehouse:
    """The operational load into an empty warehouse."""
    return _snapshot(spark, folder, "operational", SOURCE_TABLE_NAMES,
                     lambda wh: load_operational(wh, read_sources(spark, folder)).warehouse)


def after_file(spark: SparkSession, folder: str) -> Warehouse:
    """The operational load, then the voyage file."""
    return _snapshot(spark, folder, "file", WITH_FILE,
                     lambda wh: load_voyage_file(wh, read_table(spark, folder, "viagens_csv")).warehouse,
                     after_operational)


def after_conditions(spark: SparkSession, folder: str) -> Warehouse:
    """The standard run: operational load, voyage file, conditions file."""
    return _snapshot(spark, folder, "conditions", WITH_CONDITIONS,
                     lambda wh: enrich(wh, read_table(spark, folder, "condicoes_csv")).warehouse, after_file)


def file_only(spark: SparkSession, folder: str) -> Warehouse:
    """The voyage file loaded into an empty warehouse."""
    return _snapshot(spark, folder, "file-only", ("viagens_csv",),
                     lambda wh: load_voyage_file(wh, read_table(spark, folder, "viagens_csv")).warehouse)


def fanout(spark: SparkSession, folder: str) -> Warehouse:
    """The operational load storing the double join's inflated totals."""
    return _snapshot(spark, folder, "fanout", SOURCE_TABLE_NAMES,
                     lambda wh: load_operational(wh, read_sources(spark, folder), fanout=True).warehouse)


def key_floor(spark: SparkSession, folder: str) -> Warehouse:
    """Operational load, then the voyage file minting keys from KEY_FLOOR."""
    return _snapshot(spark, folder, "key-floor", WITH_FILE,
                     lambda wh: load_voyage_file(wh, read_table(spark, folder, "viagens_csv"), KEY_FLOOR).warehouse,
                     after_operational)


def rerun(spark: SparkSession, folder: str) -> Warehouse:
    """The standard run, then all three loads again on its result."""

    def again(wh: Warehouse) -> Warehouse:
        wh = load_operational(wh, read_sources(spark, folder), label="operational-2").warehouse
        wh = load_voyage_file(wh, read_table(spark, folder, "viagens_csv"), label="csv-2").warehouse
        return enrich(wh, read_table(spark, folder, "condicoes_csv"), label="enrich-2").warehouse

    return _snapshot(spark, folder, "rerun", WITH_CONDITIONS, again, after_conditions)


def after_growth(spark: SparkSession, folder: str) -> Warehouse:
    """The operational load, then again after later rows arrived in the source tables."""
    return _snapshot(spark, folder, "growth", GROWN, lambda wh: _load_grown(wh, folder), after_operational)


def _load_grown(wh: Warehouse, folder: str) -> Warehouse:
    return load_operational(wh, read_grown_sources(wh.spark, folder), label="operational-2").warehouse


def collided(spark: SparkSession, folder: str) -> Warehouse:
    """Both loads, then the operational one again on the grown source, which mistakes file members for its own."""
    return _snapshot(spark, folder, "collided", (*GROWN, "viagens_csv"), lambda wh: _load_grown(wh, folder), after_file)


def repaired(spark: SparkSession, folder: str) -> Warehouse:
    """The collided warehouse with the file's members moved to keys from KEY_FLOOR on."""
    return _snapshot(spark, folder, "repaired", (*GROWN, "viagens_csv"), lambda wh: repair_key_collisions(
        wh, after_operational(spark, folder), after_file(spark, folder), read_grown_sources(spark, folder), KEY_FLOOR
    ), collided)


def refreshed(spark: SparkSession, folder: str) -> Warehouse:
    """Two operational loads and the conditions file, then the corrective load on the grown source."""

    def load(wh: Warehouse) -> Warehouse:
        wh = enrich(wh, read_table(spark, folder, "condicoes_csv")).warehouse
        return refresh_changed_facts(wh, read_grown_sources(spark, folder))

    return _snapshot(spark, folder, "refreshed", (*GROWN, "condicoes_csv"), load, after_growth)


# -- jobs over a folder of source tables -------------------------------------

def etl_operational(spark: SparkSession, folder: str) -> DataFrame:
    """Fact table after the operational load into an empty warehouse."""
    return after_operational(spark, folder).fact


def etl_operational_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Fact table after the operational load that stores inflated totals."""
    return fanout(spark, folder).fact


def etl_voyage_file(spark: SparkSession, folder: str) -> DataFrame:
    """Fact table after loading the voyage file into an empty warehouse."""
    return file_only(spark, folder).fact


def etl_voyage_file_after_operational(spark: SparkSession, folder: str) -> DataFrame:
    """Fact table after the operational load and then the voyage file."""
    return after_file(spark, folder).fact


def etl_voyage_file_with_key_floor(spark: SparkSession, folder: str) -> DataFrame:
    """As etl_voyage_file_after_operational, file keys minted from KEY_FLOOR."""
    return key_floor(spark, folder).fact


def etl_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Fact table after the standard run's enrichment."""
    return after_conditions(spark, folder).fact


def etl_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Fact table after running the standard run twice over the same inputs."""
    return rerun(spark, folder).fact


def etl_operational_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Facts after a second operational load on the grown source; ``carga`` tells which of the two wrote each."""
    first, second = after_operational(spark, folder), after_growth(spark, folder)
    added = second.added_since(first, "f_viagem")
    return first.fact.withColumn("carga", F.lit(1)).unionByName(added.withColumn("carga", F.lit(2)))


def facts_behind_grown_source(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded facts that late fees, late containers or changed voyages left out of date."""
    return facts_behind_source(after_growth(spark, folder), read_grown_sources(spark, folder))


def etl_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Fact table after the corrective load brought it back in line with the grown source."""
    return refreshed(spark, folder).fact


def etl_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """Fact table after members of the voyage file were moved out of the way of source keys."""
    return repaired(spark, folder).fact


def fleet_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Voyages, vessels and cargo under way on each calendar day, after both loads."""
    return daily_fleet_snapshot(after_file(spark, folder))


def first_uses(spark: SparkSession, folder: str) -> DataFrame:
    """The voyage and load that first used each dimension member, after both loads."""
    return member_first_use(after_file(spark, folder))


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The stored monthly summary after a second operational load, refreshed only where months gained voyages."""
    first, second = after_operational(spark, folder), after_growth(spark, folder)
    stored = fresh_folder(spark, "summaries")
    store_summary(first, stored)
    refresh_summary(second, first, stored, version=2)
    return read_summary(second, stored)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What each load of the standard run read, applied, skipped and added."""
    return load_reports(after_conditions(spark, folder))


def vessels_after_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Vessel dimension after the operational load and the voyage file."""
    return after_file(spark, folder).read("d_barco")


def skippers_after_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Skipper dimension after the operational load and the voyage file."""
    return after_file(spark, folder).read("d_condutor")


def locations_after_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Location dimension after the operational load and the voyage file."""
    return after_file(spark, folder).read("d_localizacao")


def dates_after_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension after the operational load and the voyage file."""
    return after_file(spark, folder).read("d_tempo")


# Stop points of the resumed run: commits each run makes before it stops.
# The first run commits a batch and the next batch's members, then stops
# between that batch's members and facts; the second stops after two more
# commits; the last run, with no stop, finishes the file.
RESUME_STOPS = (3, 2)


def resumed(spark: SparkSession, folder: str, batch_lines: int = 100,
            stops: tuple[int, ...] = RESUME_STOPS) -> Warehouse:
    """The operational load, then the voyage file in committed batches,
    stopped after ``stops`` commits and restarted each time from the
    reopened warehouse until every line is loaded."""

    def in_batches(wh: Warehouse) -> Warehouse:
        for budget in (*stops, None):
            result = load_voyage_file_in_batches(
                open_warehouse(spark, wh.root), read_table(spark, folder, "viagens_csv"), batch_lines=batch_lines,
                max_commits=budget,
            )
            if result.done:
                return result.warehouse
        raise AssertionError("a run without a stop always finishes")

    return _snapshot(spark, folder, f"resumed-{batch_lines}-{stops}", WITH_FILE, in_batches, after_operational)


def etl_voyage_file_resumed(spark: SparkSession, folder: str) -> DataFrame:
    """Fact table after the voyage file was loaded in batches of 100 lines,
    stopped and restarted, after the operational load."""
    return resumed(spark, folder).fact

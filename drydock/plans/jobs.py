"""Jobs over a folder of source tables, one function of (spark, folder) each.

Source reports read the operational tables directly.  Warehouse reports read
a snapshot of the standard run (see ``drydock.plans.runs``), built once per
folder and process and shared by every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drydock.plans import conflicts, forecast, journeys, quality, reports, sea_state, source_reports, voyage_files
from drydock.plans.runs import after_conditions, after_file, after_operational
from drydock.sources.tables import read_sources, read_table
from drydock.sources.warehouse import empty_warehouse
from drydock.session import fresh_folder
from drydock.operators.integrity import raise_if_any


# -- the flat files -----------------------------------------------------------

def scan_voyage_file(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the voyage file as text, with its file position."""
    return voyage_files.scan_voyage_file(spark, folder)


def scan_conditions_file(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the conditions file as text, with its file position."""
    return voyage_files.scan_conditions_file(spark, folder)


def stage_voyage_file(spark: SparkSession, folder: str) -> DataFrame:
    """Typed first line of each voyage id, as a load into an empty warehouse takes it."""
    lines = voyage_files.scan_voyage_file(spark, folder)
    raise_if_any(voyage_files.unparsed_ids(lines), "voyage ids that are not integers")
    typed, failures = voyage_files.stage_voyages(lines)
    raise_if_any(failures, "malformed fields on lines to load")
    return typed


def stage_conditions_file(spark: SparkSession, folder: str) -> DataFrame:
    """Winning conditions line per voyage id, with the code and distance it sets."""
    lines = voyage_files.scan_conditions_file(spark, folder)
    raise_if_any(voyage_files.condition_failures(lines, include_labels=False), "malformed conditions lines")
    return voyage_files.winning_conditions(lines).select("id_viagem", "linha", "linhas", "estado_mar", "distancia_km")


def validate_voyage_file(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine report of malformed fields in the voyage file."""
    return voyage_files.voyage_file_quarantine(voyage_files.scan_voyage_file(spark, folder))


def validate_conditions_file(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine report of bad ids, distances and labels in the conditions file."""
    return voyage_files.condition_failures(voyage_files.scan_conditions_file(spark, folder))


# -- source reports -----------------------------------------------------------

def source_dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Source references that resolve to nothing."""
    return source_reports.source_dangling_references(read_sources(spark, folder))


def duplicate_container_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Container rows repeated exactly."""
    return source_reports.duplicate_container_rows(read_sources(spark, folder))


def dropped_voyages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Why completed voyages into the port miss the extract."""
    return source_reports.dropped_voyages_report(read_sources(spark, folder))


def status_values_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored status spellings and whether they count as completed."""
    return source_reports.status_values_report(read_sources(spark, folder))


def busiest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Top origin-destination pairs by completed voyages."""
    return source_reports.busiest_routes(read_sources(spark, folder))


def port_arrivals_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly completed arrivals at the port and how many reach the extract."""
    return source_reports.port_arrivals_by_month(read_sources(spark, folder))


def port_traffic_all_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """The extract's totals per destination city."""
    return source_reports.port_traffic_all_destinations(read_sources(spark, folder))


def container_voyage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Voyages, rows and mean weight per physical container."""
    return source_reports.container_voyage_counts(read_sources(spark, folder))


def late_recorded_voyages(spark: SparkSession, folder: str) -> DataFrame:
    """Voyages recorded long after later departures were recorded."""
    return source_reports.late_recorded_voyages(read_sources(spark, folder))


def approx_distinct_skippers_per_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct skippers per origin."""
    return source_reports.approx_distinct_skippers_per_origin(read_sources(spark, folder))


def approx_distinct_containers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct containers per voyage."""
    return source_reports.approx_distinct_containers(read_sources(spark, folder))


def container_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Every container's legs, with waits and breaks between them."""
    return journeys.container_journeys(read_sources(spark, folder))


def home_port_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals at the home port with the vessel's next departure."""
    return journeys.home_port_calls(read_sources(spark, folder))


def voyage_source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Where the operational source and the voyage file disagree on a voyage."""
    return conflicts.voyage_source_conflicts(read_sources(spark, folder), read_table(spark, folder, "viagens_csv"))


# -- warehouse checks and quality -------------------------------------------------

def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key presence and uniqueness of the enriched warehouse."""
    return quality.check_primary_keys(after_conditions(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL foreign keys of the enriched fact table."""
    return quality.check_not_null(after_conditions(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact foreign keys without a member in the enriched warehouse."""
    return quality.check_foreign_keys(after_conditions(spark, folder))


def check_column_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Values the standard run's two loads would write that break their types."""
    empty = empty_warehouse(spark, fresh_folder(spark, "warehouses", "empty"))
    return quality.check_column_domains(empty, read_sources(spark, folder), read_table(spark, folder, "viagens_csv"))


def negative_duration_voyages(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded facts whose arrival precedes departure."""
    return quality.negative_duration_voyages(after_file(spark, folder), after_operational(spark, folder))


def dim_natural_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Members sharing a normalised natural key."""
    return quality.dim_natural_key_collisions(after_file(spark, folder))


def surrogate_key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """File-minted keys equal to unrelated source ids."""
    return quality.surrogate_key_overlap(after_file(spark, folder), after_operational(spark, folder),
                                         read_sources(spark, folder))


def vessel_country_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """File vessels whose lines disagree on the origin country."""
    return quality.vessel_country_conflicts(after_file(spark, folder), after_operational(spark, folder),
                                            read_table(spark, folder, "viagens_csv"))


def skipper_age_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Skippers split into members by age."""
    return quality.skipper_age_splits(after_file(spark, folder))


def fleet_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet size and capacity per company after both loads."""
    return reports.fleet_by_company(after_file(spark, folder))


# -- warehouse reports ------------------------------------------------------------

def voyages_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Voyages, revenue, weight and containers per departure year."""
    return reports.voyages_per_year(after_conditions(spark, folder))


def yoy_voyage_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change in voyages."""
    return reports.yoy_voyage_growth(after_conditions(spark, folder))


def running_voyages_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly voyages with a running total."""
    return reports.running_voyages_by_month(after_conditions(spark, folder))


def enrichment_coverage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each year's voyages the enrichment covered."""
    return reports.enrichment_coverage_by_year(after_conditions(spark, folder))


def sea_state_pivot_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Voyages per month by sea state."""
    return reports.sea_state_pivot_by_month(after_conditions(spark, folder))


def revenue_rollup_date(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue rolled up the date hierarchy."""
    return reports.revenue_rollup_date(after_conditions(spark, folder))


def voyages_rollup_location(spark: SparkSession, folder: str) -> DataFrame:
    """Voyages rolled up the origin hierarchy."""
    return reports.voyages_rollup_location(after_conditions(spark, folder))


def revenue_cube_year_country_type(spark: SparkSession, folder: str) -> DataFrame:
    """Cube over year, origin country and vessel type."""
    return reports.revenue_cube_year_country_type(after_conditions(spark, folder))


def duration_stats_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duration statistics by origin country."""
    return reports.duration_stats_by_origin(after_conditions(spark, folder))


def vessel_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Containers per TEU by vessel type and year."""
    return reports.vessel_utilization(after_conditions(spark, folder))


def top_vessels_by_revenue_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Top three vessels by revenue per year."""
    return reports.top_vessels_by_revenue_per_year(after_conditions(spark, folder))


def company_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue share per shipping company."""
    return reports.company_revenue_share(after_conditions(spark, folder))


def skipper_rank_by_voyages(spark: SparkSession, folder: str) -> DataFrame:
    """Top skippers by voyages within each licence class."""
    return reports.skipper_rank_by_voyages(after_conditions(spark, folder))


def skipper_age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Skippers and voyages by age band."""
    return reports.skipper_age_bands(after_conditions(spark, folder))


def containers_per_voyage_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Voyages by number of containers carried."""
    return reports.containers_per_voyage_histogram(after_conditions(spark, folder))


def speed_by_sea_state(spark: SparkSession, folder: str) -> DataFrame:
    """Average and top speed per sea state."""
    return reports.speed_by_sea_state(after_conditions(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate duration median and 90th percentile per vessel type."""
    return reports.approx_duration_quantiles(after_conditions(spark, folder))


def fact_star_view(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact with its dimension attributes."""
    return reports.fact_star_view(after_conditions(spark, folder))


def growth_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Flat-rate five-year forecast of the fact table."""
    return forecast.growth_forecast(after_conditions(spark, folder))


def growth_forecast_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line five-year forecast of yearly facts."""
    return forecast.growth_forecast_trend(after_conditions(spark, folder))


def predict_sea_state(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted sea state of facts the conditions file never reached."""
    return sea_state.predict_sea_state(after_conditions(spark, folder))


def sea_state_holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the sea-state predictor on held-out enriched facts."""
    return sea_state.sea_state_holdout_accuracy(after_conditions(spark, folder))


def sea_state_by_origin_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Observed sea states of enriched voyages per origin and departure quarter."""
    return sea_state.sea_state_by_origin_quarter(after_conditions(spark, folder))

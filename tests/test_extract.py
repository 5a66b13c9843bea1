from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from drydock.plans.extract import extract_voyages_from_folder
from drydock.plans.sql import reference_sql
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_extract_matches_reference_sql(spark, scale):
    folder = sf_dir(scale)
    n = assert_same_rows(extract_voyages_from_folder(spark, folder), folder, reference_sql("extract_voyages"))
    assert n > 0


def test_fanout_example(spark):
    # Two containers (1000.5, 2000) and three fees (10, 20, 30) on one voyage.
    from drydock.plans.extract import with_child_totals
    from drydock.sources.tables import SourceTables

    voyages = spark.createDataFrame([(1,)], "idviagem bigint")
    containers = spark.createDataFrame(
        [(100, 1, Decimal("1000.5")), (101, 1, Decimal("2000"))],
        "idcontentor bigint, viagem_idviagem bigint, pesocontentor decimal(12,3)",
    )
    fees = spark.createDataFrame(
        [(1, Decimal(10)), (1, Decimal(20)), (1, Decimal(30))], "viagem_idviagem bigint, valor decimal(12,2)"
    )
    src = SourceTables(None, None, None, None, None, containers, fees)
    plain = with_child_totals(voyages, src).select("num_contentores", "peso_total_contentores_kg", "receita_taxas_eur")
    inflated = with_child_totals(voyages, src, fanout=True).select("peso_total_contentores_kg", "receita_taxas_eur")
    assert plain.collect()[0] == (2, Decimal("3000.500"), Decimal("60.00"))
    assert inflated.collect()[0] == (Decimal("9001.500"), Decimal("120.00"))


def test_duration_truncates_toward_zero(spark):
    from drydock.functions.measures import duration_hours

    df = spark.sql(
        "select timestamp_ntz'2024-01-01 10:30:00' a, timestamp_ntz'2024-01-01 12:29:00' b"
    )
    r = df.select(duration_hours("a", "b").alias("x"), duration_hours("b", "a").alias("y")).collect()[0]
    assert (r.x, r.y) == (1, -1)
    nulls = df.select(duration_hours(F.lit(None).cast("timestamp_ntz"), "b").alias("z")).collect()[0]
    assert nulls.z is None

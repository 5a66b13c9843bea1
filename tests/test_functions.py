"""Scalar rules: parsing, normalisation, sea states, rounding, hash draws."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from drydock.functions.impute import impute_sex, impute_vessel_size
from drydock.functions.measures import does_not_fit, duration_days_as_hours, store_as
from drydock.functions.parsing import parse_date_dmy, parse_decimal, parse_int
from drydock.functions.text import map_sea_state, match_text, normalize_code


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_int(spark):
    assert one_col(spark, [" 12 ", "\t-7", "+3", "12.0", "", None, "1_0", "x", "99999999999"],
                   lambda c: parse_int(c, "int")) == [12, -7, 3, None, None, None, None, None, None]


def test_parse_decimal(spark):
    got = one_col(spark, ["1,234", "1e3", " 2.5 ", "1.234,56", "", None, "nan", ".5", "-0,25"], parse_decimal)
    assert got == [Decimal("1.234000"), Decimal("1000.000000"), Decimal("2.500000"), None, None, None, None,
                   Decimal("0.500000"), Decimal("-0.250000")]


def test_parse_date(spark):
    got = one_col(spark, ["1/2/2024", "01/12/2024", "31/02/2024", "1/2/24", " 1/2/2024", ""], parse_date_dmy)
    assert got == [date(2024, 2, 1), date(2024, 12, 1), None, None, None, None]


def test_normalize_code(spark):
    # the third value ends in a no-break space, as some files hold
    assert one_col(spark, ["\tm ", " f ", "F ", None], normalize_code) == ["M", "F", "F", ""]


def test_match_text(spark):
    assert one_col(spark, ["FigFoz  ", " figfoz", "Évora", None], match_text) == ["figfoz", " figfoz", "évora", None]


def test_sea_state(spark):
    labels = ["muito calmo", "pouco calmo", "Muito agitado", "tempestade", " TEMPESTUOSO ", "Moderado", "", None, "n/d"]
    assert one_col(spark, labels, map_sea_state) == [1, 2, 4, 5, 5, 3, None, None, None]


def test_store_rounding_and_overflow(spark):
    df = spark.createDataFrame([(Decimal("1.075"),), (Decimal("1e11"),)], "v decimal(20,6)")
    rows = df.select(does_not_fit("v", "decimal(12,2)").alias("bad")).collect()
    assert [r.bad for r in rows] == [False, True]
    assert df.where("v < 100").select(store_as("v", "decimal(12,2)")).first()[0] == Decimal("1.08")


def test_days_as_hours(spark):
    df = spark.createDataFrame([(date(2024, 1, 2), date(2024, 1, 1))], "a date, b date")
    assert df.select(duration_days_as_hours("a", "b")).first()[0] == -24


def test_hash_draws_are_stable_and_in_range(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    out = df.select(impute_vessel_size(F.col("k")).alias("s"), impute_sex(F.col("k")).alias("x"))
    stats = out.agg(F.min("s"), F.max("s"), F.avg(F.when(F.col("x") == "M", 1).otherwise(0))).first()
    assert Decimal("70.0") <= stats[0] and stats[1] <= Decimal("400.0")
    assert 0.45 < stats[2] < 0.55
    again = df.select(impute_vessel_size(F.col("k")).alias("s"), impute_sex(F.col("k")).alias("x"))
    assert out.exceptAll(again).count() == 0

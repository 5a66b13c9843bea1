"""Integrity checks that a Parquet warehouse does not enforce by itself.

Each check is a query that returns violations, so a job runs it before a
write and stops on any row.  Rules about single rows are tested in one scan
per table; rules about keys aggregate (partial aggregation first) or
anti-join.  None collects table rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drydock.functions.measures import does_not_fit
from drydock.operators.facts import by_key, without
from drydock.schema import FOREIGN_KEYS, TEXT_LIMITS, WAREHOUSE_SCHEMAS, primary_key


class IntegrityError(RuntimeError):
    """A load would break a key, nullability, reference or type rule."""


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, rows with a NULL key, key values held by several rows."""
    frames = []
    for name, df in tables.items():
        key = primary_key(name)
        per_key = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(
            per_key.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("linhas"),
                F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias(
                    "chaves_nulas"
                ),
                F.count_if(F.col("_k").isNotNull() & (F.col("_n") > 1)).cast("bigint").alias("chaves_repetidas"),
            ).select(F.lit(name).alias("tabela"), "*")
        )
    return union_all(frames)


def not_null_report(fact: DataFrame, columns: tuple[str, ...] = tuple(FOREIGN_KEYS)) -> DataFrame:
    """One row per required column: facts holding NULL there."""
    counts = fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(F.expr(f"stack({len(columns)}, {stack}) AS (coluna, nulos)")).select(
        "coluna", F.col("nulos").cast("bigint")
    )


def foreign_key_report(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """One row per fact column and non-NULL value missing from its dimension."""
    return without_member(references_of(fact), dimensions)


def references_of(fact: DataFrame) -> DataFrame:
    """(coluna, valor, factos): the members that facts refer to, each with the number of facts.

    Each fact's references are exploded into (column, value) pairs and
    counted once, aggregating on the map side, so a member referred to by a
    large share of facts costs one row per task.  Columns are numbers until
    the pairs are counted.
    """
    values = F.posexplode(F.array(*[F.col(c).cast("bigint") for c in FOREIGN_KEYS])).alias("_c", "valor")
    counted = fact.select(values).where(F.col("valor").isNotNull()).groupBy("_c", "valor").agg(F.count(F.lit(1)).alias("factos"))
    return counted.select(F.get(F.array(*map(F.lit, FOREIGN_KEYS)), F.col("_c")).alias("coluna"), "valor", "factos")


def without_member(references: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """The ``references`` whose dimension lacks the member.

    One join with every dimension's keys, tagged with the referring column,
    finds them.
    """
    keys = union_all([
        dimensions[dim_name].select(F.lit(column).alias("coluna"), F.col(dim_key).cast("bigint").alias("valor"))
        for column, (dim_name, dim_key) in FOREIGN_KEYS.items()
    ])
    return without(references, keys, ["coluna", "valor"])


def broken_values(df: DataFrame, table: str, required: tuple[str, ...] = ()) -> Column:
    """All values of one row of ``table`` that break a rule, as an array of (regra, coluna, valor).

    Rules: 'nulo' for a missing value in a ``required`` column, 'tipo' for
    text beyond its declared length (in code points) or a number that,
    rounded half-up to the column scale, does not fit the column.  Use it on
    rows about to be written, with measures *before* rounding; one scan of the
    rows finds every violation.
    """
    found = [F.when(F.col(c).isNull(), _violation("nulo", c)) for c in required]
    limits = TEXT_LIMITS.get(table, {})
    for field in WAREHOUSE_SCHEMAS[table].fields:
        if field.name == primary_key(table) or field.name not in df.columns:
            continue
        if field.name in limits:
            found.append(F.when(F.char_length(field.name) > limits[field.name], _violation("tipo", field.name)))
        elif isinstance(field.dataType, (T.DecimalType, T.IntegerType)):
            found.append(F.when(does_not_fit(field.name, field.dataType), _violation("tipo", field.name)))
    return F.array_compact(F.array(*found))


def _violation(rule: str, column: str) -> Column:
    return F.struct(F.lit(rule).alias("regra"), F.lit(column).alias("coluna"),
                    F.col(column).cast("string").alias("valor"))


def row_report(df: DataFrame, table: str, required: tuple[str, ...] = ()) -> DataFrame:
    """(tabela, id, regra, coluna, valor): one row per value of ``df`` that breaks a rule."""
    key = F.col(primary_key(table)).cast("bigint").alias("id")
    broken = df.select(key, F.explode(broken_values(df, table, required)).alias("_v"))
    return broken.select(F.lit(table).alias("tabela"), "id", "_v.*")


def domain_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Values that break their declared text length or numeric precision, of several tables."""
    return union_all([row_report(df, name).drop("regra") for name, df in tables.items()])


def key_report(new: DataFrame, existing: DataFrame, table: str) -> DataFrame:
    """Primary keys of ``new`` rows that are missing, repeated or taken by an ``existing`` row."""
    key = primary_key(table)
    keys = new.groupBy(F.col(key).cast("bigint").alias("id")).agg(F.count(F.lit(1)).alias("_n"))
    taken = existing.select(F.col(key).cast("bigint").alias("id"), F.lit(True).alias("_taken"))
    rule = (F.when(F.col("id").isNull(), "nulo").when(F.col("_n") > 1, "repetido").when(F.col("_taken"), "existente"))
    return keys.join(by_key(taken), "id", "left").withColumn("regra", rule).where(F.col("regra").isNotNull()).select(
        F.lit(table).alias("tabela"), "id", "regra", F.lit(key).alias("coluna"), F.col("id").cast("string").alias("valor")
    )


def raise_if_any(report: DataFrame, what: str, sample: int = 10) -> None:
    """Stop with a sample of the violations if the report has rows.

    The usual outcome is no violation, so the report is counted in one pass
    (a limit would scan partitions in growing rounds, a job each); samples
    are fetched only when there is something to show.
    """
    found = report.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    if found:
        shown = "; ".join(str(r.asDict()) for r in report.limit(sample).collect())
        raise IntegrityError(f"{what} ({found} in all): {shown}")

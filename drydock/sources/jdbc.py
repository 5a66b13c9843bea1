"""Relational sources and sinks over JDBC.

Reads are split into key ranges so that every executor pulls its own slice
(the database sees ``num_partitions`` range queries); declared types are
imposed with ``customSchema`` and then conformed, never inferred.  Writes
append in batches.  A keyed update is staged: the new values are written to a
staging table, then one set-based UPDATE joins it to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from drydock.schema import WAREHOUSE_SCHEMAS, conform


def _ddl_type(dtype: T.DataType) -> str:
    if isinstance(dtype, T.DecimalType):
        return f"DECIMAL({dtype.precision},{dtype.scale})"
    return {
        "bigint": "BIGINT", "int": "INT", "string": "STRING", "date": "DATE", "timestamp_ntz": "TIMESTAMP",
        "timestamp": "TIMESTAMP", "double": "DOUBLE",
    }[dtype.simpleString()]


def custom_schema(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {_ddl_type(f.dataType)}" for f in schema.fields)


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest key, one row read through the connection."""
    row = (
        spark.read.format("jdbc").options(url=url, query=f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}",
                                          **properties).load().first()
    )
    lo, hi = row[0], row[1]
    return (int(lo), int(hi)) if lo is not None else (0, 0)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    key: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` key ranges with declared types.

    Rows whose key is NULL or outside the bounds are still read: Spark's
    first and last ranges are open-ended and NULL keys go to the first.
    """
    props = dict(properties or {})
    lo, hi = bounds if bounds is not None else key_bounds(spark, url, table, key, props)
    df = (
        spark.read.format("jdbc")
        .options(url=url, dbtable=table, partitionColumn=key, lowerBound=str(lo), upperBound=str(max(hi, lo + 1)),
                 numPartitions=str(num_partitions), customSchema=custom_schema(schema), **props)
        .load()
    )
    return conform(df, schema)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000) -> None:
    """Append rows to ``table`` in batched inserts."""
    df.write.format("jdbc").options(url=url, dbtable=table, batchsize=str(batch_size), **(properties or {})).mode(
        "append"
    ).save()


def publish_table(wh_table: DataFrame, name: str, url: str, properties: dict[str, str] | None = None) -> None:
    """Append warehouse rows, conformed to the declared schema, to ``name``."""
    append_jdbc(conform(wh_table, WAREHOUSE_SCHEMAS[name]), url, name, properties)


def keyed_update_statement(target: str, staging: str, key: str, columns: list[str]) -> str:
    """One set-based UPDATE of ``columns`` from ``staging``, matched on ``key``.

    Standard SQL (correlated subqueries), so it runs on any database; rows
    of the target without a staging match are left alone, and nothing is
    inserted.
    """
    sets = ", ".join(f"{c} = (SELECT s.{c} FROM {staging} s WHERE s.{key} = {target}.{key})" for c in columns)
    return f"UPDATE {target} SET {sets} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE s.{key} = {target}.{key})"


def execute_statement(spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None) -> int:
    """Run one statement on the database through the JVM's JDBC driver manager."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        try:
            return stmt.executeUpdate(sql)
        finally:
            stmt.close()
    finally:
        conn.close()


def apply_keyed_update(
    spark: SparkSession, updates: DataFrame, url: str, target: str, key: str, columns: list[str],
    properties: dict[str, str] | None = None, staging: str | None = None,
) -> int:
    """Stage ``updates`` and apply them to ``target`` as one keyed UPDATE."""
    staging = staging or f"{target}_staging"
    updates.select(key, *columns).write.format("jdbc").options(url=url, dbtable=staging, **(properties or {})).mode(
        "overwrite"
    ).save()
    return execute_statement(spark, url, keyed_update_statement(target, staging, key, columns), properties)

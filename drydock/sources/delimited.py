"""Delimited text files read as text, bound by header name, with file position.

Fields are never inferred: every field stays text (an empty field reads as
'') so that the loads' strict parsers decide what is valid.  Extra columns
are ignored; a missing header column is an error.  The file position
``linha`` numbers lines 1, 2, ... in file order across the files of ``path``.
It is computed without a global sort: rows are bucketed by (file, split),
each split's rows are ordered by their row id within the split, and the small
table of bucket counts gives each split its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drydock.operators.ordering import assign_dense_keys
from drydock.schema import CONDITIONS_FILE_FIELDS, VOYAGE_FILE_FIELDS
from drydock.sources.tables import text_fields


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str,
    fields: tuple[str, ...],
    position: str = "linha",
    multiline: bool = False,
) -> DataFrame:
    """Read headed, UTF-8 (BOM allowed) delimited files as text with positions.

    ``multiline`` allows quoted newlines; it stops Spark from splitting a
    file, so keep it off for large files that do not need it.
    """
    raw = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    missing = [f for f in fields if f not in raw.columns]
    if missing:
        raise ValueError(f"header of {path} lacks {missing}")
    located = raw.select(
        *[F.col(f"`{f}`").alias(f) for f in fields],
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
    )
    numbered = assign_dense_keys(
        located.withColumn("_ord", F.struct("_file", "_split", "_row")),
        "_ord",
        position,
        0,
        bucket=F.struct("_file", "_split"),
    )
    return text_fields(numbered, position, fields)


def read_voyage_file(spark: SparkSession, path: str) -> DataFrame:
    """The ';'-separated voyage file."""
    return read_delimited(spark, path, ";", VOYAGE_FILE_FIELDS)


def read_conditions_file(spark: SparkSession, path: str) -> DataFrame:
    """The ','-separated sea-conditions file."""
    return read_delimited(spark, path, ",", CONDITIONS_FILE_FIELDS)

"""Reproducible stand-ins for attributes the sources lack.

A new vessel from the voyage file has no size and a new operational skipper
has no sex.  Both are filled with a draw that is uniform over its range but
computed from a hash of the member's identity, so every run, partitioning and
retry gives the same value.  These values are synthetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = "drydock"


def hash_draw(column_name: str, *parts: Column, seed: str = SEED) -> Column:
    """An integer uniform on [0, 2**32) from md5(seed | column | parts)."""
    text = F.concat_ws("|", F.lit(seed), F.lit(column_name), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def impute_vessel_size(*key: Column) -> Column:
    """Length from 70.0 to 400.0 metres with one decimal.

    round(70 + 330 u, 1) with u = h / 2**32, in exact integer arithmetic:
    tenths = 700 + floor((6600 h + 2**32) / 2**33).
    """
    h = hash_draw("tamanho", *key)
    tenths = F.lit(700) + F.floor((F.lit(6600) * h + F.lit(2**32)) / F.lit(2**33)).cast("bigint")
    return (tenths.cast("decimal(10,0)") / F.lit(10)).cast("decimal(10,2)")


def impute_sex(*key: Column) -> Column:
    """'M' or 'F' with even odds."""
    return F.when(hash_draw("sexo", *key) < F.lit(2**31), F.lit("M")).otherwise(F.lit("F"))

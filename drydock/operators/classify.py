"""A categorical classifier made of group counts: the most frequent label of
the most specific group with enough support.

The model is a list of levels, from the most specific grouping of the
features to the coarsest (the empty grouping, every training row).  For each
level and group it keeps the label seen most often in training (ties go to
the smallest label) with its votes and the group's support.  A row takes its
prediction from the first level whose group it belongs to and that holds at
least ``min_support`` training rows.

Training is one aggregation over grouping sets, so the training rows are
scanned once whatever the number of levels, and partial aggregation on the
map side means a group holding a third of all rows sends one row per task
to the shuffle.  The model has one row per (level, group): its size is
bounded by the feature cardinalities, not by the number of rows.  NULL is a
value of its own: a feature that is NULL matches groups where it is NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ModeModel:
    """Per level (list of feature columns): group -> label, votes, support."""

    levels: tuple[tuple[str, ...], ...]
    cells: DataFrame
    label: str


def level_name(level: tuple[str, ...]) -> str:
    return "+".join(level) if level else "todos"


def fit_mode_model(train: DataFrame, label: str, levels: list[tuple[str, ...]], min_support: int = 1) -> ModeModel:
    """Count labels per group of every level; keep each group's winning label.

    ``label`` must be an integer code; training rows whose label is NULL are
    ignored.  Returns the model; ``cells`` has the level index ``_nivel``,
    every feature column (NULL where the level does not group on it), and
    ``_previsto``, ``_votos``, ``_suporte``.
    """
    if min_support < 1:
        raise ValueError("min_support must be at least 1")
    if len({frozenset(level) for level in levels}) != len(levels):
        raise ValueError("levels must group on different sets of features")
    features = sorted({c for level in levels for c in level})
    rows = train.where(F.col(label).isNotNull()).select(*features, F.col(label).cast("bigint").alias("_y"))
    sets = [[F.col(c) for c in level] + [F.col("_y")] for level in levels]
    # grouping_id() tells which grouping set a row came from: a bit per feature column, set when the
    # column is not grouped.  Each level's bits are computed here to name it.
    order = [*features, "_y"]
    gid_of = {
        sum(1 << (len(order) - 1 - order.index(c)) for c in features if c not in level): i
        for i, level in enumerate(levels)
    }
    counts = rows.groupingSets(sets, *[F.col(c) for c in order]).agg(
        F.grouping_id(*[F.col(c) for c in order]).alias("_gid"), F.count(F.lit(1)).alias("_n")
    )
    level_index = F.lit(None).cast("int")
    for gid, i in gid_of.items():
        level_index = F.when(F.col("_gid") == gid, F.lit(i)).otherwise(level_index)
    cells = (
        counts.withColumn("_nivel", level_index)
        .groupBy("_nivel", *features)
        .agg(
            F.max(F.struct(F.col("_n"), (-F.col("_y")).alias("_neg"))).alias("_best"),
            F.sum("_n").alias("_suporte"),
        )
        .where(F.col("_suporte") >= min_support)
        .select(
            "_nivel", *features,
            (-F.col("_best._neg")).alias("_previsto"),
            F.col("_best._n").alias("_votos"),
            F.col("_suporte"),
        )
    )
    return ModeModel(tuple(tuple(level) for level in levels), cells, label)


def predict_mode(model: ModeModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``previsto``, ``nivel``, ``votos``, ``suporte`` and ``confianca``.

    Each level's groups are joined on that level's features with NULL-safe
    equality; the first level that matches wins.  A level's table holds one
    row per group, small next to the rows; adaptive execution broadcasts it
    when its measured size allows, and splits skewed partitions otherwise.
    The empty level is one row and is always broadcast.  Rows no level
    matches (an empty training set) keep NULL predictions.
    """
    out = rows
    picks = []
    for i, level in enumerate(model.levels):
        cell = model.cells.where(F.col("_nivel") == i).select(
            *[F.col(c).alias(f"_c{i}_{c}") for c in level],
            F.struct(
                F.lit(i).alias("nivel_idx"), "_previsto", "_votos", "_suporte"
            ).alias(f"_m{i}"),
        )
        if level:
            cond = [out[c].eqNullSafe(cell[f"_c{i}_{c}"]) for c in level]
            out = out.join(cell, cond, "left").drop(*[f"_c{i}_{c}" for c in level])
        else:
            out = out.withColumn("_all", F.lit(0)).join(
                F.broadcast(cell.withColumn("_all", F.lit(0))), "_all", "left"
            ).drop("_all")
        picks.append(F.col(f"_m{i}"))
    best = F.coalesce(*picks)
    names = F.create_map(*[x for i, level in enumerate(model.levels) for x in (F.lit(i), F.lit(level_name(level)))])
    return out.withColumn("_m", best).select(
        *rows.columns,
        F.col("_m._previsto").cast("int").alias("previsto"),
        names[F.col("_m.nivel_idx")].alias("nivel"),
        F.col("_m._votos").alias("votos"),
        F.col("_m._suporte").alias("suporte"),
        (F.col("_m._votos") / F.col("_m._suporte")).alias("confianca"),
    )


def accuracy_by_level(predicted: DataFrame, label: str) -> DataFrame:
    """Rows, hits and accuracy per deciding level and overall, over rows with a known label."""
    known = predicted.where(F.col(label).isNotNull())
    hit = (F.col("previsto") == F.col(label)).cast("int")
    per_level = known.groupBy(F.coalesce(F.col("nivel"), F.lit("nenhum")).alias("nivel")).agg(
        F.count(F.lit(1)).alias("linhas"), F.sum(F.coalesce(hit, F.lit(0))).alias("acertos")
    )
    total = per_level.agg(F.lit("total").alias("nivel"), F.sum("linhas").alias("linhas"),
                          F.sum("acertos").alias("acertos"))
    return per_level.unionByName(total).withColumn("exatidao", F.col("acertos") / F.col("linhas"))

"""Predict the sea state of voyages the conditions file never covered.

The enrichment sets a distance on every fact it reaches, so a fact without
a distance was never enriched.  Enriched facts with a known sea state train a
fall-back mode classifier (``drydock.operators.classify``) on route, season
and vessel:

1. origin, departure month and vessel type;
2. origin and departure quarter;
3. origin country and departure quarter;
4. departure month;
5. every enriched voyage.

The destination is the home port for every fact, so the origin is the route.
Each prediction says which level decided it, its votes and support.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drydock.operators.classify import accuracy_by_level, fit_mode_model, predict_mode
from drydock.schema import D_DATE, D_LOCATION, D_VESSEL
from drydock.sources.warehouse import Warehouse

LEVELS: list[tuple[str, ...]] = [
    ("origem", "mes", "tipo"),
    ("origem", "trimestre"),
    ("pais_origem", "trimestre"),
    ("mes",),
    (),
]

# Fewest training voyages a group needs before its mode is trusted.
MIN_SUPPORT = 5


def sea_state_features(wh: Warehouse) -> DataFrame:
    """Per fact: id, route, season, vessel type, sea state and whether it was enriched.

    Facts meet three dimensions, each one row per member; the date
    dimension has one row per calendar day and is broadcast.
    """
    f = wh.fact
    d = F.broadcast(wh.read(D_DATE).select(F.col("idtempo").alias("_t"), "mes", "trimestre"))
    v = wh.read(D_VESSEL).select(F.col("idbarco").alias("_b"), "tipo")
    loc = wh.read(D_LOCATION).select(
        F.col("idlocalizacao").alias("_l"), F.col("cidade").alias("cidade_origem"), F.col("pais").alias("pais_origem")
    )
    j = (
        f.join(d, f.d_tempo_partida == d._t, "left")
        .join(v, f.d_barco_idbarco == v._b, "left")
        .join(loc, f.d_localizacao_idlocalizacao == loc._l, "left")
    )
    return j.select(
        "idviagem",
        F.col("d_localizacao_idlocalizacao").alias("origem"),
        "cidade_origem",
        "pais_origem",
        "mes",
        "trimestre",
        "tipo",
        "estado_mar",
        F.col("distancia_km").isNotNull().alias("enriquecida"),
    )


def predict_sea_state(wh: Warehouse, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Predicted sea state of every fact never enriched.

    Columns: idviagem, origem, cidade_origem, pais_origem, mes, trimestre, tipo,
    estado_mar_previsto, nivel (the grouping that decided), votos, suporte
    and confianca (votos / suporte).
    """
    features = wh.stage(sea_state_features(wh), "sea-state-features")
    model = fit_mode_model(features.where("enriquecida"), "estado_mar", LEVELS, min_support)
    cells = wh.stage(model.cells, "sea-state-model")
    model = type(model)(model.levels, cells, model.label)
    targets = features.where(~F.col("enriquecida")).drop("estado_mar", "enriquecida")
    return predict_mode(model, targets).withColumnRenamed("previsto", "estado_mar_previsto")


def sea_state_holdout_accuracy(wh: Warehouse, holdout: float = 0.2, seed: int = 17,
                               min_support: int = MIN_SUPPORT) -> DataFrame:
    """Accuracy on enriched facts held out of training, per deciding level.

    The split is a seeded random split of the enriched facts with a known
    sea state; the model is trained on the rest.
    """
    features = wh.stage(sea_state_features(wh), "sea-state-features")
    known = features.where(F.col("enriquecida") & F.col("estado_mar").isNotNull())
    train, test = known.randomSplit([1.0 - holdout, holdout], seed)
    model = fit_mode_model(train, "estado_mar", LEVELS, min_support)
    return accuracy_by_level(predict_mode(model, test), "estado_mar")


def sea_state_by_origin_quarter(wh: Warehouse) -> DataFrame:
    """Observed sea states of enriched voyages per origin and departure quarter.

    Columns: origem, cidade_origem, pais_origem, trimestre, viagens,
    estado_1 ... estado_5, sem_estado (enriched with an unknown label),
    moda (the most frequent known state, ties to the smaller code; NULL when
    none is known) and parcela_moda (its share of the known states).  One
    aggregation: the mode is read from the five counts of each group.
    """
    enriched = sea_state_features(wh).where("enriquecida")
    counts = [F.count_if(F.col("estado_mar") == F.lit(k)).alias(f"estado_{k}") for k in range(1, 6)]
    grouped = enriched.groupBy("origem", "cidade_origem", "pais_origem", "trimestre").agg(
        F.count(F.lit(1)).alias("viagens"), *counts, F.count_if(F.col("estado_mar").isNull()).alias("sem_estado")
    )
    best = F.greatest(*[F.struct(F.col(f"estado_{k}").alias("n"), F.lit(-k).alias("neg")) for k in range(1, 6)])
    known = F.col("viagens") - F.col("sem_estado")
    return grouped.withColumn("_best", best).select(
        "origem", "cidade_origem", "pais_origem", "trimestre", "viagens",
        *[f"estado_{k}" for k in range(1, 6)], "sem_estado",
        F.when(F.col("_best.n") > 0, -F.col("_best.neg")).cast("int").alias("moda"),
        F.when(known > 0, F.col("_best.n") / known).alias("parcela_moda"),
    )

"""The fall-back mode classifier, on small rows built here."""

import random
from collections import Counter

import pandas as pd
import pytest

from drydock.operators.classify import accuracy_by_level, fit_mode_model, level_name, predict_mode

LEVELS = [("origem", "mes", "tipo"), ("origem", "trimestre"), ("pais", "trimestre"), ("mes",), ()]
SCHEMA = "id bigint, origem bigint, pais string, mes int, trimestre int, tipo string, estado int"


def _rows(n: int, seed: int, noise: float) -> list[tuple]:
    """Made-up voyages whose state follows origin and season, with noise and odd rows."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        origem = rnd.choice([1, 2, 3, 4, None])
        mes = rnd.randint(1, 12)
        tipo = rnd.choice(["ro-ro", "graneleiro", None])
        pais = {1: "Portugal", 2: "Portugal", 3: "Espanha", 4: "Egito", None: None}[origem]
        state = ((origem or 0) + (mes - 1) // 3) % 5 + 1
        if rnd.random() < noise:
            state = rnd.randint(1, 5)
        if rnd.random() < 0.03:
            state = None
        out.append((i, origem, pais, mes, (mes - 1) // 3 + 1, tipo, state))
    return out


def _brute_force(train: list[tuple], target: tuple, min_support: int):
    cols = ["id", "origem", "pais", "mes", "trimestre", "tipo", "estado"]
    t = dict(zip(cols, target))
    for level in LEVELS:
        votes = Counter(
            r[6] for r in train if r[6] is not None and all(dict(zip(cols, r))[c] == t[c] for c in level)
        )
        support = sum(votes.values())
        if support >= min_support:
            best = sorted(votes.items(), key=lambda kv: (-kv[1], kv[0]))[0]
            return best[0], level_name(level), best[1], support
    return None, None, None, None


@pytest.mark.parametrize("min_support", [1, 4])
def test_predictions_equal_brute_force(spark, min_support):
    train = _rows(300, 1, 0.3)
    # Targets include an origin never seen in training and NULL features.
    targets = _rows(60, 2, 0.0) + [(1000, 99, "Marrocos", 5, 2, "ro-ro", None), (1001, None, None, 1, 1, None, None)]
    model = fit_mode_model(spark.createDataFrame(train, SCHEMA), "estado", LEVELS, min_support)
    got = predict_mode(model, spark.createDataFrame(targets, SCHEMA)).toPandas().set_index("id")
    assert len(got) == len(targets)
    for row in targets:
        want = _brute_force(train, row, min_support)
        g = got.loc[row[0]]
        have = (None if pd.isna(g.previsto) else int(g.previsto), g.nivel,
                None if pd.isna(g.votos) else int(g.votos), None if pd.isna(g.suporte) else int(g.suporte))
        assert have == want, (row, have, want)


def test_no_training_rows_gives_no_prediction(spark):
    model = fit_mode_model(spark.createDataFrame([], SCHEMA), "estado", LEVELS, 1)
    got = predict_mode(model, spark.createDataFrame(_rows(5, 3, 0.0), SCHEMA)).collect()
    assert len(got) == 5 and all(r.previsto is None and r.nivel is None for r in got)


def test_held_out_accuracy_beats_the_overall_mode(spark):
    train = spark.createDataFrame(_rows(2000, 4, 0.2), SCHEMA)
    test = spark.createDataFrame(_rows(500, 5, 0.2), SCHEMA)
    model = fit_mode_model(train, "estado", LEVELS, 5)
    scores = {r.nivel: r for r in accuracy_by_level(predict_mode(model, test), "estado").collect()}
    overall = fit_mode_model(train, "estado", [()], 1)
    baseline = {r.nivel: r for r in accuracy_by_level(predict_mode(overall, test), "estado").collect()}
    assert scores["total"].exatidao > 0.75
    assert scores["total"].exatidao > baseline["total"].exatidao + 0.3


def test_repeated_levels_are_refused(spark):
    with pytest.raises(ValueError):
        fit_mode_model(spark.createDataFrame([], SCHEMA), "estado", [("origem", "mes"), ("mes", "origem")], 1)

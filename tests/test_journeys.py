"""Journeys, port calls, conflicts and the stored summary, against counts by hand and plain SQL.  Small tables are made up."""

import datetime as dt
import random

from drydock.functions.text import match_text
from drydock.plans import jobs, runs
from drydock.plans.journeys import container_journeys, home_port_calls
from drydock.plans.monthly_summary import summarise
from drydock.schema import SOURCE_SCHEMAS
from drydock.sources.tables import SourceTables
from tests.conftest import sf_dir

START = dt.datetime(2024, 1, 1)
PLACES = [(1, "figfoz", "Portugal"), (2, "FigFoz ", "portugal"), (3, "Vigo", "Espanha"), (4, "vigo", "Espanha "), (5, "Brest", None)]


def made_up(spark, voyages, containers=()):
    rows = {"viagem": voyages, "localizacao": PLACES, "contentores": list(containers)}
    return SourceTables(**{name: spark.createDataFrame(rows.get(name, []), SOURCE_SCHEMAS[name])
                           for name in ("viagem", "localizacao", "barco", "empresabarco", "condutor", "contentores", "taxas")})


def random_voyages(n):
    rng = random.Random(4)
    for i in range(1, n + 1):
        a, b = (None if rng.random() < .05 else START + dt.timedelta(hours=rng.randrange(400)) for _ in range(2))
        if a and b and rng.random() < .9:
            b = a + dt.timedelta(hours=rng.randrange(40), minutes=rng.choice([0, 59]))
        yield (i, a, b, rng.choice(["concluida", "Concluida ", "aberta"]), rng.choice([1, 2, 3, 4, 5, 9, None]), rng.choice([1, 2, 3, 4, 5, None]),
               rng.choice([1, 1, 1, 2, None]), 1)


def hours(a, b):
    return int((b - a).total_seconds() / 3600)


def test_port_calls_equal_a_search_by_hand(spark):
    voyages = list(random_voyages(400))
    done = [v for v in voyages if v[3].lower().rstrip() == "concluida" and v[6] is not None]
    calls = [v for v in done if v[5] in (1, 2) and v[2]]
    want = {}
    for v in calls:
        out = min(((d[1], d[0]) for d in done if d[4] in (1, 2) and d[1] and d[6] == v[6] and d[0] != v[0] and d[1] >= v[2]), default=None)
        missed = out and any(c[6] == v[6] and c[0] != v[0] and v[2] < c[2] < out[0] for c in calls)
        want[v[0]] = (v[6], v[2], out and out[1], out and out[0], None if missed or not out else hours(v[2], out[0]))
    got = {r.idviagem: tuple(r)[1:] for r in home_port_calls(made_up(spark, voyages)).collect()}
    assert got == want


def test_container_legs_equal_a_walk_by_hand(spark):
    voyages, rng = list(random_voyages(150)), random.Random(5)
    carried = [(rng.randrange(12), rng.randrange(1, 160), None) for _ in range(600)]
    place = {i: (c.lower().rstrip(), p.lower().rstrip()) if p else None for i, c, p in PLACES}
    by_id = {v[0]: v for v in voyages if v[3].lower().rstrip() == "concluida" and v[1] and v[2]}
    want = set()
    for box in range(12):
        legs = sorted((by_id[v] for v in {v for b, v, _ in carried if b == box} if v in by_id), key=lambda v: (v[1], v[2], v[0]))
        for n, leg in enumerate(legs):
            before = legs[n - 1] if n else None
            apart = None
            if before and before[5] is not None and leg[4] is not None:
                apart = before[5] != leg[4] and not (place.get(before[5]) and place.get(before[5]) == place.get(leg[4]))
            want.add((box, leg[0], n + 1, leg[4], leg[5], before and before[0], before and hours(before[2], leg[1]), apart))
    assert {tuple(r) for r in container_journeys(made_up(spark, voyages, carried)).collect()} == want


def test_a_refreshed_summary_equals_a_new_one(spark):
    folder = sf_dir("sf0.001")
    got, wh = runs.monthly_summary(spark, folder), runs.after_growth(spark, folder)
    new, old = summarise(wh, wh.fact), runs.after_operational(spark, folder)
    assert got.drop("reescrito").exceptAll(new).count() == 0 and new.exceptAll(got.drop("reescrito")).count() == 0
    assert got.where("NOT reescrito").drop("reescrito").exceptAll(summarise(old, old.fact)).count() == 0
    assert got.select("reescrito").distinct().count() == 2


def test_conflicts_list_what_differs(spark):
    folder = sf_dir("sf0.001")
    rows = jobs.voyage_source_conflicts(spark, folder).collect()
    extract = {r.idviagem: r for r in jobs.read_sources(spark, folder).viagem.select("idviagem", "datapartida", match_text("status").alias("s")).collect()}
    assert rows and len({r.idviagem for r in rows}) == len(rows) and all(extract[r.idviagem].s == "concluida" for r in rows)
    for r in rows:
        assert ("receita" in r.diferencas) == (r.receita_origem != r.receita_ficheiro)
        assert ("peso" in r.diferencas) == (r.peso_origem != r.peso_ficheiro)

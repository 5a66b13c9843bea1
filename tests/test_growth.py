"""The warehouse after its source has grown: second load, reconciliation, refresh, key repair and audits."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from drydock.plans import runs
from drydock.plans.first_use import member_first_use
from drydock.plans.fleet import daily_fleet_snapshot
from drydock.plans.key_repair import repair_key_collisions
from drydock.plans.loads import load_operational, load_reports, load_voyage_file
from drydock.plans.reconcile import facts_behind_source, refresh_changed_facts
from drydock.schema import D_DATE, FACT, FILE_SCHEMAS, SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from drydock.sources.tables import SourceTables, lay_over, read_grown_sources
from drydock.sources.warehouse import empty_warehouse
from tests.conftest import sf_dir

DAY = dt.datetime(2024, 5, 1)


def day(n: int) -> dt.datetime:
    return DAY + dt.timedelta(days=n)


# A made-up source: one port, two other places, two vessels of one company.
PLACES = [(1, "figfoz", "Portugal"), (2, "Vigo", "Espanha"), (3, "Porto", "Portugal")]
VESSELS = [(10, "Aurora", "cargueiro", Decimal("120.5"), "Portugal", 500, 1), (11, "Boreal", "tanque", Decimal(300), "Espanha", None, 1)]
SKIPPERS = [(20, "Ana", 41, "A"), (21, "Rui", 35, "B")]


def source(spark, voyages, containers=(), fees=(), vessels=VESSELS, skippers=SKIPPERS) -> SourceTables:
    rows = {
        "localizacao": PLACES, "empresabarco": [(1, "Atlantica")], "barco": vessels, "condutor": skippers,
        "viagem": voyages, "contentores": list(containers), "taxas": list(fees),
    }
    return SourceTables(**{name: spark.createDataFrame(r, SOURCE_SCHEMAS[name]) for name, r in rows.items()})


def voyage(i, start, end, vessel=10, skipper=20, status="concluida", origin=2, port=1):
    return (i, *[None if n is None else day(n) for n in (start, end)], status, origin, port, vessel, skipper)


def same(a, b):
    for table in WAREHOUSE_TABLES:
        x, y = a.read(table), b.read(table)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, table


def grown(spark):
    """A first source, what it became, and the warehouse of a load from each."""
    old = source(spark, [voyage(1, 1, 3), voyage(2, 2, 4), voyage(3, 3, 5), voyage(4, 4, 6, status="aberta"), voyage(9, 5, 5)],
                 [(100, 1, Decimal(10))], [(1, Decimal(5))])
    new = source(spark, [voyage(1, 1, 3), voyage(2, 2, 7, vessel=11), voyage(3, 3, 5, status="cancelada"), voyage(4, 4, 6),
                         voyage(5, 1, 9, vessel=12), voyage(9, 5, None)],
                 [(100, 1, Decimal(10)), (101, 1, Decimal(7))], [(1, Decimal(5)), (2, Decimal("9999999999.99")), (2, Decimal(1))],
                 vessels=[*VESSELS, (12, "Cometa", "cargueiro", None, None, 200, 1)])
    return old, new


def test_a_second_load_adds_only_new_voyages(spark, scratch):
    old, new = grown(spark)
    first = load_operational(empty_warehouse(spark, scratch), old).warehouse
    second = load_operational(first, new, label="second").warehouse
    assert second.fact.join(first.fact, "idviagem", "left_semi").exceptAll(first.fact).count() == 0
    assert {r.idviagem for r in second.added_since(first, FACT).collect()} == {4, 5}
    assert {r.idbarco for r in second.read("d_barco").collect()} == {10, 12}
    dates = {r.idtempo: r.datacompleta for r in second.added_since(first, D_DATE).collect()}
    # Dates 1 to 5 are there; voyage 4 comes first and brings its arrival, then voyage 5 brings its own.
    assert dates == {6: day(6).date(), 7: day(9).date()}
    third = load_operational(second, new, label="third").warehouse
    same(second, third)
    assert [(r.lidas, r.aplicadas) for r in load_reports(third).orderBy("lidas", "aplicadas").collect()] == [(4, 4), (5, 0), (5, 2)]


def test_facts_behind_their_source_and_the_refresh(spark, scratch):
    old, new = grown(spark)
    wh = load_operational(empty_warehouse(spark, scratch), old).warehouse
    wh = load_operational(wh, new, label="second").warehouse
    enriched = wh.fact.withColumns({"estado_mar": F.lit(3), "distancia_km": F.lit(Decimal("70.5"))})
    wh = wh.commit(replacements={FACT: enriched})
    got = {r.idviagem: (r.situacao, r.colunas, r.receita_atual, r.peso_atual) for r in facts_behind_source(wh, new).collect()}
    assert got == {
        1: ("alterada", ["num_contentores", "peso_total_contentores_kg"], Decimal("5.00"), Decimal("17.000")),
        2: ("alterada", ["d_barco_idbarco", "d_tempo_chegada", "receita_taxas_eur", "teu_total", "duracao_viagem_horas"],
            Decimal("10000000000.99"), Decimal("0.000")),
        3: ("ausente", [], None, None),
        9: ("alterada", ["d_tempo_chegada"], Decimal("0.00"), Decimal("0.000")),
    }
    after = refresh_changed_facts(wh, new)
    facts = {r.idviagem: r for r in after.fact.collect()}
    stored = {r.idviagem: r for r in wh.fact.collect()}
    assert set(facts) == {1, 2, 4, 5, 9}
    assert (facts[1].num_contentores, facts[1].peso_total_contentores_kg, facts[1].estado_mar) == (2, Decimal(17), 3)
    # Voyage 2 earns more than its column holds and voyage 9 has no arrival: both keep what they had.
    assert facts[2] == stored[2] and facts[9] == stored[9]
    assert tuple(after.extras("revisoes").first()) == (1, 1, 2)
    assert {(r.idviagem, r.regra, r.coluna) for r in after.extras("quarentena").collect()} == {
        (2, "tipo", "receita_taxas_eur"), (9, "nulo", "d_tempo_chegada")}


def test_a_second_refresh_changes_nothing(spark):
    folder = sf_dir("sf0.001")
    once = runs.refreshed(spark, folder)
    src = read_grown_sources(spark, folder)
    same(once, refresh_changed_facts(once, src))
    # What still differs could not be stored; everything else now equals the source.
    assert facts_behind_source(once, src).count() == once.extras("quarentena").select("idviagem").distinct().count()


def test_a_repair_equals_a_load_with_keys_of_its_own(spark, scratch):
    folder = sf_dir("sf0.001")
    src = read_grown_sources(spark, folder)
    want = load_operational(runs.key_floor(spark, folder).clone_to(scratch), src, label="second").warehouse
    got = runs.repaired(spark, folder)
    same(got, want)
    collided = runs.collided(spark, folder)
    assert got.extras("reparacoes").where("idviagem IS NOT NULL").count() > 0
    assert got.fact.count() == collided.fact.count()
    again = repair_key_collisions(got, runs.after_operational(spark, folder), runs.after_file(spark, folder), src, runs.KEY_FLOOR)
    assert again is got


def fleet_by_hand(facts):
    """Day by day and voyage by voyage."""
    trips = [f for f in facts if f[2] <= f[3]]
    at = min(f[2] for f in trips)
    while at <= max(f[3] for f in trips):
        now = [f for f in trips if f[2] <= at <= f[3]]
        yield (at, len(now), len({f[1] for f in now}), sum(f[4] or 0 for f in now), sum(f[5] or 0 for f in now),
               sum(f[2] == at for f in trips), sum(f[3] == at for f in trips))
        at += dt.timedelta(days=1)


def test_daily_snapshot_equals_a_count_day_by_day(spark, scratch):
    spans = [(1, 1, 4), (1, 2, 3), (1, 2, 8), (1, 9, 9), (2, 4, 4), (2, 5, 4), (3, 20, 22), (1, 8, 12), (3, 22, 22), (2, 30, 1)]
    facts = [(i, v, day(a).date(), day(b).date(), None if i == 3 else i, 2 * i) for i, (v, a, b) in enumerate(spans)]
    days = sorted({d for f in facts for d in f[2:4]})
    keys = {d: i + 1 for i, d in enumerate(days)}
    raw = spark.createDataFrame([(i, v, keys[a], keys[b], t, c) for i, v, a, b, t, c in facts],
                                "idviagem bigint, d_barco_idbarco bigint, d_tempo_partida int, d_tempo_chegada int, teu_total int, num_contentores int")
    null = {f.name: F.lit(None) for f in WAREHOUSE_SCHEMAS[FACT] if f.name not in raw.columns}
    dates = spark.createDataFrame([(i, d) for d, i in keys.items()], "idtempo int, datacompleta date").withColumns(
        {f.name: F.lit(None) for f in WAREHOUSE_SCHEMAS[D_DATE] if f.name not in ("idtempo", "datacompleta")})
    wh = empty_warehouse(spark, scratch)
    assert daily_fleet_snapshot(wh).count() == 0
    got = [tuple(r) for r in daily_fleet_snapshot(wh.commit({FACT: raw.withColumns(null), D_DATE: dates})).orderBy("data").collect()]
    assert got == list(fleet_by_hand(facts))


def test_daily_snapshot_keeps_its_balance(spark):
    rows = runs.fleet_by_day(spark, sf_dir("sf0.001")).orderBy("data").collect()
    for before, now in zip(rows, rows[1:]):
        assert now.data - before.data == dt.timedelta(days=1)
        assert now.viagens == before.viagens - before.chegadas + now.partidas
        assert 0 <= now.navios <= now.viagens


def test_keys_ascend_with_first_use(spark):
    uses = member_first_use(runs.after_file(spark, sf_dir("sf0.001"))).collect()
    assert all(u.idviagem is not None and (u.linha is None) == (u.carga == "operational") for u in uses)
    for table in ("barco", "condutor", "localizacao", "tempo"):
        members = sorted((u for u in uses if u.dimensao == table), key=lambda u: u.id)
        place = [(u.carga == "csv", u.linha or u.idviagem) for u in members]
        from_file = [p for p in place if p[0]]
        assert place[len(place) - len(from_file):] == from_file == sorted(from_file)
        if table == "tempo":
            assert place == sorted(place)


@pytest.mark.parametrize("repeats", [1, 2])
def test_first_use_of_a_file_loaded_after_another(spark, scratch, repeats):
    line = {"idviagem": "7", "datapartida": "1/5/2024", "datachegada": "2/5/2024", "taxa": "1", "numerocontentores": "1", "peso": "1",
            "capacidadeteu": "500", "nomebarco": "AURORA", "tipobarco": "cargueiro", "nomecondutor": "Eva", "idadecondutor": "30",
            "certificacao": "C", "sexo": "F", "cidade_origem": "Vigo", "pais_origem": "Espanha"}
    schema = FILE_SCHEMAS["viagens_csv"]
    lines = spark.createDataFrame([tuple({**line, "linha": i + 1}[f] for f in schema.fieldNames()) for i in range(repeats)], schema)
    wh = load_operational(empty_warehouse(spark, scratch), source(spark, [voyage(8, 0, 1)])).warehouse
    wh = load_voyage_file(wh, lines).warehouse
    got = {(r.dimensao, r.id): (r.carga, r.idviagem, r.linha) for r in member_first_use(wh).collect()}
    assert got == {("barco", 10): ("operational", 8, None), ("condutor", 20): ("operational", 8, None), ("condutor", 21): ("csv", 7, 1),
                   ("localizacao", 2): ("operational", 8, None), ("tempo", 1): ("operational", 8, None), ("tempo", 2): ("operational", 8, None)}


def test_later_rows_replace_older_ones(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    later = spark.createDataFrame([(2, "c"), (3, None)], "k int, v string")
    assert {(r.k, r.v) for r in lay_over(old, later, "k").collect()} == {(1, "a"), (2, "c"), (3, None)}


def test_first_uses_are_found_without_a_broadcast(spark):
    plan = runs.first_uses(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

"""Generic operators: ordering, dense keys, medians, running maxima, checks."""

import random

from pyspark.sql import functions as F

from drydock.operators.integrity import foreign_key_report, primary_key_report
from drydock.operators.ordering import assign_dense_keys, keep_first, keep_last, next_key
from drydock.operators.statistics import exact_median, max_before


def test_keep_first_and_last(spark):
    rows = [(1, 10, "a"), (1, 5, "b"), (2, 7, "c"), (1, 20, "d"), (2, 3, "e")]
    df = spark.createDataFrame(rows, "k int, o int, v string")
    first = {r.k: r.v for r in keep_first(df, ["k"], "o").collect()}
    last = {r.k: (r.v, r.n) for r in keep_last(df, ["k"], "o", count_as="n").collect()}
    assert first == {1: "b", 2: "e"}
    assert last == {1: ("d", 3), 2: ("c", 2)}


def test_dense_keys_do_not_depend_on_partitioning(spark):
    random.seed(7)
    orders = random.sample(range(1, 10_000_000), 3000)
    base = spark.createDataFrame([(o,) for o in orders], "o bigint")
    expected = {o: i + 101 for i, o in enumerate(sorted(orders))}
    for parts in (1, 4, 64):
        df = base.repartition(parts)
        got = assign_dense_keys(df, "o", "id", 100, bucket_width=1 << 16).collect()
        assert {r.o: r.id for r in got} == expected


def test_sparse_orders_need_no_window_over_all_buckets(spark):
    random.seed(9)
    orders = sorted({random.randrange(-(1 << 62), 1 << 62) for _ in range(2000)}) + [(1 << 62) + i for i in range(50)]
    df = spark.createDataFrame([(o, o % 1000) for o in orders], "o bigint, v bigint").repartition(7)
    got = {r.o: r.id for r in assign_dense_keys(df, "o", "id", 5).collect()}
    assert got == {o: i + 6 for i, o in enumerate(orders)}
    best = {r.o: r.m for r in max_before(df, "o", "v", "m").collect()}
    assert all(best[o] == max((p % 1000 for p in orders[:i]), default=None) for i, o in enumerate(orders))


def test_next_key_with_floor(spark):
    df = spark.createDataFrame([(5,), (12,), (1_000_000_000_000_003,)], "id bigint")
    assert next_key(df, "id").first()[0] == 1_000_000_000_000_003
    assert next_key(df.where("id < 100"), "id", floor=1000).first()[0] == 999
    assert next_key(df, "id", floor=1_000_000_000_000_000).first()[0] == 1_000_000_000_000_003
    assert next_key(df.where("id < 0"), "id").first()[0] == 0


def test_exact_median_matches_brute_force(spark):
    random.seed(3)
    rows = [(random.choice("abc"), random.choice([None, *range(20)])) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: r.mediana for r in exact_median(df, ["g"], "v").collect()}
    for g in "abc":
        vals = sorted(v for k, v in rows if k == g and v is not None)
        n = len(vals)
        want = (vals[(n - 1) // 2] + vals[n // 2]) / 2
        assert got[g] == want


def test_max_before_matches_brute_force(spark):
    random.seed(5)
    rows = [(i, random.choice([None, *range(100)])) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "o bigint, v int")
    got = {r.o: r.m for r in max_before(df, "o", "v", "m", bucket_width=32).collect()}
    best = None
    for o, v in rows:
        assert got[o] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_key_reports(spark):
    fact = spark.createDataFrame(
        [(1, 10, 20, 30, 1, 2), (2, 11, 20, 30, 1, 9), (2, None, 20, 30, 1, 2)],
        "idviagem bigint, d_barco_idbarco bigint, d_condutor_idcondutor bigint, "
        "d_localizacao_idlocalizacao bigint, d_tempo_partida int, d_tempo_chegada int",
    )
    pk = {r.tabela: (r.linhas, r.chaves_nulas, r.chaves_repetidas)
          for r in primary_key_report({"f_viagem": fact}).collect()}
    assert pk == {"f_viagem": (3, 0, 1)}
    dims = {
        "d_barco": spark.createDataFrame([(10,)], "idbarco bigint"),
        "d_condutor": spark.createDataFrame([(20,)], "idcondutor bigint"),
        "d_localizacao": spark.createDataFrame([(30,)], "idlocalizacao bigint"),
        "d_tempo": spark.createDataFrame([(1,), (2,)], "idtempo int"),
    }
    fk = sorted(tuple(r) for r in foreign_key_report(fact, dims).collect())
    assert fk == [("d_barco_idbarco", 11, 1), ("d_tempo_chegada", 9, 1)]


def test_joins_by_key_send_no_rows_through_the_driver(spark):
    from drydock.operators.facts import only_new, update_matched

    facts = spark.range(50).select("id", F.lit(None).cast("int").alias("v"))
    updates = spark.range(40, 60).select("id", F.lit(1).alias("v"))
    for joined, rows in ((update_matched(facts, updates, "id", ["v"]), 50), (only_new(updates, facts, "id"), 10)):
        assert joined.count() == rows
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_newer_rows_replace_older_ones_without_a_broadcast(spark):
    from drydock.sources.tables import lay_over

    old, later = (spark.range(*ids).select("id", F.lit(state).alias("state")) for ids, state in (((0, 9), "old"), ((6, 12), "new")))
    grown = lay_over(old, later, "id")
    assert {r.id: r.state for r in grown.collect()} == {i: "old" if i < 6 else "new" for i in range(12)} and grown.count() == 12
    assert "Broadcast" not in grown._jdf.queryExecution().executedPlan().toString()

"""The three loads of the voyage warehouse and the standard run.

* ``load_operational``: extracted voyages not yet loaded become facts; their
  vessel, skipper, origin and dates become members under source ids.
* ``load_voyage_file``: the first line of each voyage id not yet loaded
  becomes a fact; members are matched by natural key or minted.
* ``enrich``: the last conditions line per voyage id overwrites sea state and
  distance of that fact; only the files that hold such facts are rewritten.

Each load is a fixed number of Spark jobs whatever the row count: stage the
rows to apply once (written under the warehouse folder on shared storage, so
later steps and retries read the same rows), validate them, write new members in one commit,
then facts and the load report in a second.  A load stopped at any point and
run again reuses committed members and skips committed facts, so re-running
is always safe.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drydock.functions.impute import impute_sex, impute_vessel_size
from drydock.functions.measures import EUR_RATE, convert_currency, duration_days_as_hours
from drydock.operators.dimensions import (
    key_names,
    members_by_source_key,
    normalised_key,
    resolve_by_natural_key,
    resolve_dates,
)
from drydock.operators.facts import by_key, update_matched
from drydock.operators.integrity import (
    IntegrityError,
    key_report,
    raise_if_any,
    references_of,
    row_report,
    union_all,
    without_member,
)
from drydock.operators.ordering import next_key
from drydock.plans.extract import bound_for_port, extract_rows, qualified_voyages, with_child_totals
from drydock.plans.voyage_files import (
    condition_failures,
    condition_lines,
    field_failures,
    first_lines,
    parse_voyage_lines,
    unparsed_ids,
    unparsed_lines,
    voyage_lines,
    winning_conditions,
    with_voyage_id,
)
from drydock.schema import (
    D_DATE,
    D_LOCATION,
    D_SKIPPER,
    D_VESSEL,
    DIMENSION_TABLES,
    FACT,
    FOREIGN_KEYS,
    LOCATION_SPEC,
    SKIPPER_SPEC,
    VESSEL_SPEC,
    WAREHOUSE_SCHEMAS,
    no_rows,
)
from drydock.sources.tables import SourceTables
from drydock.sources.warehouse import Warehouse

# Company stored on vessels first seen in the voyage file.
FILE_VESSEL_COMPANY = "Empresa Desconhecida (csv)"

REPORT_COLUMNS = (
    "carga", "lidas", "aplicadas", "ignoradas", "novos_barcos", "novos_condutores", "novas_localizacoes",
    "novas_datas",
)


@dataclass(frozen=True)
class LoadResult:
    warehouse: Warehouse
    report: DataFrame


@dataclass(frozen=True)
class LoadPlan:
    """Rows a load would write, before rounding to storage types."""

    facts: DataFrame
    members: dict[str, DataFrame]
    report: DataFrame


def _count(df: DataFrame | None) -> DataFrame:
    if df is None:
        return None
    return df.agg(F.count(F.lit(1)).alias("n"))


def _report(spark: SparkSession, carga: str, lidas: DataFrame, aplicadas: DataFrame,
            members: dict[str, DataFrame | None]) -> DataFrame:
    """One-row load report assembled from one-row counts (no driver round trip)."""
    row = lidas.select(F.col("n").alias("lidas")).crossJoin(aplicadas.select(F.col("n").alias("aplicadas")))
    for name in ("novos_barcos", "novos_condutores", "novas_localizacoes", "novas_datas"):
        m = members.get(name)
        if m is None:
            row = row.withColumn(name, F.lit(0).cast("bigint"))
        else:
            row = row.crossJoin(m.agg(F.count(F.lit(1)).alias(name)))
    return row.select(
        F.lit(carga).alias("carga"),
        F.col("lidas").cast("bigint"),
        F.col("aplicadas").cast("bigint"),
        (F.col("lidas") - F.col("aplicadas")).cast("bigint").alias("ignoradas"),
        *[F.col(c).cast("bigint").alias(c) for c in REPORT_COLUMNS[4:]],
    ).coalesce(1)


def check_before_write(wh: Warehouse, facts: DataFrame, members: dict[str, DataFrame], updates: bool = False) -> DataFrame:
    """Stop before anything is written if new rows break a key, NULL, reference or type rule.

    Existing rows were checked when they were written, so only new rows are
    examined: primary keys must be present, unique and not yet taken, foreign
    keys present and resolvable among existing plus new members, values
    within their declared types.  All checks run as one job.  With
    ``updates`` the facts are new values of stored ones.  Returns the
    members that the facts refer to, for :func:`check_references`.
    """
    dims = {t: wh.read(t).unionByName(members[t].select(*WAREHOUSE_SCHEMAS[t].fieldNames()))
            if t in members else wh.read(t) for t in DIMENSION_TABLES}
    stored = wh.fact.limit(0) if updates else wh.fact
    found = [row_report(facts, FACT, required=tuple(FOREIGN_KEYS)), key_report(facts, stored, FACT)]
    for table, rows in members.items():
        found += [row_report(rows, table), key_report(rows, wh.read(table), table)]
    references = wh.stage(references_of(facts), "references")
    raise_if_any(union_all([*found, _dangling(references, dims)]), "load stopped before writing")
    return references


def _dangling(references: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Foreign keys without a member, in the shape of the other violations."""
    return without_member(references, dims).select(
        F.lit(FACT).alias("tabela"), F.lit(None).cast("bigint").alias("id"), F.lit("sem membro").alias("regra"),
        "coluna", F.col("valor").cast("string").alias("valor"),
    )


def check_references(wh: Warehouse, references: DataFrame) -> None:
    """Stop before facts are committed if the members committed by now lack one that they refer to."""
    raise_if_any(_dangling(references, {t: wh.read(t) for t in DIMENSION_TABLES}), "facts without a committed member")


def replace_facts(wh: Warehouse, facts: DataFrame, label: str, extra: dict[str, DataFrame],
                  dimensions: dict[str, DataFrame] | None = None) -> Warehouse:
    """Write ``facts`` (and ``dimensions``) as new versions of their tables, check them, then commit them as one.

    The rows are checked as written but before any snapshot lists them, so a
    violation leaves the warehouse as it was and nothing is computed twice.
    """
    paths = {t: wh.write(t, df) for t, df in {**(dimensions or {}), FACT: facts}.items()}
    after = {t: wh.written(t, paths[t]) if t in paths else wh.read(t) for t in (*DIMENSION_TABLES, FACT)}
    none = {t: no_rows(wh.spark, WAREHOUSE_SCHEMAS[t]) for t in paths}
    found = [key_report(after[t], none[t], t) for t in paths]
    found += [row_report(after[FACT], FACT, required=tuple(FOREIGN_KEYS)), _dangling(references_of(after[FACT]), after)]
    raise_if_any(union_all(found), "new version not committed")
    return wh.commit_written({}, label, extra, replacements=paths)


def _fact_rows(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact columns in declared order, measures still unrounded.

    ``keep`` names extra columns carried after them (a file position); the
    store drops them on write.
    """
    fields = WAREHOUSE_SCHEMAS[FACT].fields
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in fields], *keep)


# -- operational load -----------------------------------------------------

def load_operational(wh: Warehouse, src: SourceTables, fanout: bool = False, label: str = "operational") -> LoadResult:
    """Append newly extracted voyages as facts, with their members."""
    return _commit(wh, plan_operational(wh, src, fanout), label, stage_facts=False)


def staged_and_checked(wh: Warehouse, plan: LoadPlan, stage_facts: bool = True) -> tuple[LoadPlan, DataFrame]:
    """Check the plan's rows, with its facts first computed once into staging.

    The checks and the write that follow then read the staged facts, so the
    joins that produce them run once.  Staging pays off when facts come
    from joins of fact-sized rows (the voyage file's rows meet three member
    mappings); the operational load's facts are a scan plus a broadcast
    date lookup, cheaper to compute twice than to write twice.  Members are
    staged already.  The members that
    the facts refer to come with the plan.
    """
    facts = wh.stage(plan.facts, "facts") if stage_facts else plan.facts
    references = check_before_write(wh, facts, plan.members)
    return LoadPlan(facts, plan.members, plan.report), references


def _commit(wh: Warehouse, plan: LoadPlan, label: str, stage_facts: bool) -> LoadResult:
    """Check, then write members (one commit) and facts with the report (another)."""
    plan, references = staged_and_checked(wh, plan, stage_facts)
    wh = wh.commit(appends=plan.members, label=label)
    check_references(wh, references)
    side = {"cargas": plan.report, "origens": fact_origins(plan.facts, wh.seq)}
    wh = wh.commit(appends={FACT: plan.facts}, label=label, extra=side)
    return LoadResult(wh, plan.report)


def fact_origins(facts: DataFrame, sequence: int) -> DataFrame:
    """Where facts come from, kept beside them: the load, its place in the order of loads, and the file line.

    Facts of the operational load have no line.
    """
    from_file = "linha" in facts.columns
    return facts.select(
        "idviagem", F.lit("csv" if from_file else "operational").alias("carga"),
        F.lit(sequence).cast("bigint").alias("ordem_carga"),
        (F.col("linha") if from_file else F.lit(None)).cast("bigint").alias("linha"),
    )


def plan_operational(wh: Warehouse, src: SourceTables, fanout: bool = False) -> LoadPlan:
    """Rows the operational load would append to ``wh``.

    Vessel, skipper and origin members take their source ids; a new
    skipper's sex is imputed.  Dates are numbered after the largest date key
    in order of first use: voyages by ascending id, departure first.
    """
    spark = wh.spark
    # Voyages meet the facts before they get their vessel's, skipper's and places' attributes: less has to move.
    loaded = wh.fact.select("idviagem", F.lit(True).alias("_loaded"))
    voyages = bound_for_port(src).join(by_key(loaded), "idviagem", "left").withColumn("_apply", F.col("_loaded").isNull())
    staged = wh.stage(qualified_voyages(replace(src, viagem=voyages)), "voyages")
    # Only voyages to load need totals, so a later load reads the children of few.
    new = wh.stage(extract_rows(with_child_totals(staged.where("_apply"), src, fanout)), "extract")

    raise_if_any(
        new.where(F.col("datapartida").isNull() | F.col("datachegada").isNull()).select("idviagem"),
        "voyages to load lack a departure or arrival time",
    )

    facts, members = rows_of_extract(wh, new)
    report = _report(spark, "operational", _count(staged), _count(new),
                     {"novos_barcos": members[D_VESSEL], "novos_condutores": members[D_SKIPPER],
                      "novas_localizacoes": members[D_LOCATION], "novas_datas": members[D_DATE]})
    return LoadPlan(facts, members, report)


def rows_of_extract(wh: Warehouse, new: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The facts of extracted voyages, and the members they need that ``wh`` lacks."""
    vessels = members_by_source_key(
        wh.read(D_VESSEL),
        new.select(
            "idbarco", F.col("nomebarco").alias("nome"), F.col("tipobarco").alias("tipo"),
            F.col("tamanhobarco").alias("tamanho"), F.col("paisbarco").alias("pais"), "capacidadeteu",
            F.col("nomeempresabarco").alias("nomeempresa"), F.col("idviagem").alias("_ord"),
        ),
        "idbarco",
        "_ord",
    )
    skippers = members_by_source_key(
        wh.read(D_SKIPPER),
        new.select(
            "idcondutor", F.col("nomecondutor").alias("nome"), F.col("idadecondutor").alias("idade"),
            "certificacao", F.col("idviagem").alias("_ord"),
        ),
        "idcondutor",
        "_ord",
    ).withColumn("sexo", impute_sex(F.col("idcondutor")))
    origins = members_by_source_key(
        wh.read(D_LOCATION),
        new.select(
            F.col("id_origem").alias("idlocalizacao"), F.col("cidade_origem").alias("cidade"),
            F.col("pais_origem").alias("pais"), F.col("idviagem").alias("_ord"),
        ),
        "idlocalizacao",
        "_ord",
    )
    dates = wh.stage(
        resolve_dates(wh.read(D_DATE), new, "idviagem", ["datapartida", "datachegada"],
                      next_key(wh.read(D_DATE), "idtempo")),
        "dates",
    )
    new_dates = dates.where("_new")

    facts = _fact_rows(_with_date_keys(new, dates).select(*fact_values()))
    members = {D_VESSEL: vessels, D_SKIPPER: skippers, D_LOCATION: origins}
    return facts, {**{t: wh.stage(df, t) for t, df in members.items()}, D_DATE: new_dates}


def fact_values(departure: str = "d_tempo_partida", arrival: str = "d_tempo_chegada") -> list[Column]:
    """Fact columns of an extract row, unrounded; the date columns are taken from the two named ones."""
    return [
        F.col("idviagem"),
        F.col("idbarco").alias("d_barco_idbarco"),
        F.col("idcondutor").alias("d_condutor_idcondutor"),
        F.col("id_origem").alias("d_localizacao_idlocalizacao"),
        F.col(departure).alias("d_tempo_partida"),
        F.col(arrival).alias("d_tempo_chegada"),
        F.col("receita_taxas_eur"),
        F.col("num_contentores"),
        F.col("peso_total_contentores_kg"),
        F.coalesce(F.col("capacidadeteu"), F.lit(0)).alias("teu_total"),
        F.coalesce(F.col("duracao_viagem_horas"), F.lit(0)).alias("duracao_viagem_horas"),
    ]


def _with_date_keys(rows: DataFrame, dates: DataFrame, dep: str = "datapartida", arr: str = "datachegada") -> DataFrame:
    """Attach departure and arrival date keys.

    ``dates`` has one row per calendar day used, a size bounded by the
    calendar, so it is broadcast rather than shuffled against the rows.
    """
    keys = dates.select("datacompleta", F.col("idtempo"))
    d = F.broadcast(keys.select(F.col("datacompleta").alias("_dd"), F.col("idtempo").alias("d_tempo_partida")))
    a = F.broadcast(keys.select(F.col("datacompleta").alias("_ad"), F.col("idtempo").alias("d_tempo_chegada")))
    out = rows.join(d, F.to_date(rows[dep]) == d._dd, "left").join(a, F.to_date(rows[arr]) == a._ad, "left")
    return out.drop("_dd", "_ad")


# -- voyage-file load -----------------------------------------------------

def load_voyage_file(
    wh: Warehouse,
    raw_lines: DataFrame,
    key_floor: int | None = None,
    label: str = "csv",
    rate: Decimal = EUR_RATE,
) -> LoadResult:
    """Append the file's first line per voyage id, matching members by natural key."""
    return _commit(wh, plan_voyage_file(wh, raw_lines, key_floor, rate), label, stage_facts=True)


def plan_voyage_file(
    wh: Warehouse,
    raw_lines: DataFrame,
    key_floor: int | None = None,
    rate: Decimal = EUR_RATE,
) -> LoadPlan:
    """Rows the voyage-file load would append to ``wh``.

    Lines are taken in ``linha`` order.  A line is skipped when its id is
    already a fact or appeared on an earlier line; only its id is parsed.
    Every other line must parse, else nothing is written.  New vessel,
    skipper and location members are numbered after the largest existing key
    (or from ``key_floor``), new dates after the largest date key, in order
    of first line.
    """
    spark = wh.spark
    lines = with_voyage_id(voyage_lines(raw_lines))
    first = wh.stage(first_lines(lines, wh.fact), "first")
    found = first.agg(F.count("_id").alias("ids"), F.count_if(F.col("_id").isNull()).alias("unparsed")).first()
    if found.unparsed:
        raise_if_any(unparsed_ids(lines), "voyage ids that are not integers")
    # Whole lines move only if there are some to load, and are parsed once: a field that failed is NULL then.
    kept = lines.join(by_key(first), ["_id", "linha"], "left_semi") if found.ids else lines.where(F.lit(False))
    staged = wh.stage(parse_voyage_lines(kept), "lines")
    if staged.agg(unparsed_lines(staged)).first()[0]:
        raise_if_any(field_failures(kept), "malformed fields on lines to load")

    vessel_map = wh.stage(
        resolve_by_natural_key(
            wh.read(D_VESSEL), staged, VESSEL_SPEC,
            {
                "nome": F.col("nomebarco"), "tipo": F.col("tipobarco"), "capacidadeteu": F.col("capacidadeteu"),
                "pais": F.col("pais_origem"), "nomeempresa": F.lit(FILE_VESSEL_COMPANY),
            },
            "linha", next_key(wh.read(D_VESSEL), "idbarco", key_floor),
            derive=lambda m: m.withColumn("tamanho", impute_vessel_size(*[F.col(k) for k in key_names(VESSEL_SPEC)])),
            stage=lambda df: wh.stage(df, "vessel-keys"),
        ),
        "vessels",
    )
    skipper_map = wh.stage(
        resolve_by_natural_key(
            wh.read(D_SKIPPER), staged, SKIPPER_SPEC,
            {
                "nome": F.col("nomecondutor"), "idade": F.col("idadecondutor"),
                "certificacao": F.col("certificacao"), "sexo": F.col("sexo"),
            },
            "linha", next_key(wh.read(D_SKIPPER), "idcondutor", key_floor), stage=lambda df: wh.stage(df, "skipper-keys"),
        ),
        "skippers",
    )
    location_map = wh.stage(
        resolve_by_natural_key(
            wh.read(D_LOCATION), staged, LOCATION_SPEC,
            {"cidade": F.col("cidade_origem"), "pais": F.col("pais_origem")},
            "linha", next_key(wh.read(D_LOCATION), "idlocalizacao", key_floor), stage=lambda df: wh.stage(df, "location-keys"),
        ),
        "locations",
    )
    dates = wh.stage(
        resolve_dates(wh.read(D_DATE), staged, "linha", ["datapartida", "datachegada"],
                      next_key(wh.read(D_DATE), "idtempo")),
        "dates",
    )

    rows = staged
    rows = _attach_member(rows, vessel_map, VESSEL_SPEC,
                          {"nome": "nomebarco", "tipo": "tipobarco", "capacidadeteu": "capacidadeteu"},
                          "d_barco_idbarco")
    rows = _attach_member(rows, skipper_map, SKIPPER_SPEC,
                          {"nome": "nomecondutor", "idade": "idadecondutor", "certificacao": "certificacao"},
                          "d_condutor_idcondutor")
    rows = _attach_member(rows, location_map, LOCATION_SPEC, {"cidade": "cidade_origem", "pais": "pais_origem"},
                          "d_localizacao_idlocalizacao")
    rows = _with_date_keys(rows, dates)
    facts = _fact_rows(
        rows.select(
            "linha",
            "idviagem", "d_barco_idbarco", "d_condutor_idcondutor", "d_localizacao_idlocalizacao",
            "d_tempo_partida", "d_tempo_chegada",
            convert_currency("taxa", rate).alias("receita_taxas_eur"),
            F.col("numerocontentores").alias("num_contentores"),
            F.col("peso").alias("peso_total_contentores_kg"),
            F.col("capacidadeteu").alias("teu_total"),
            duration_days_as_hours("datapartida", "datachegada").alias("duracao_viagem_horas"),
        ),
        keep=("linha",),
    )
    vessels = vessel_map.where("_new")
    skippers = skipper_map.where("_new")
    origins = location_map.where("_new")
    new_dates = dates.where("_new")
    members = {D_VESSEL: vessels, D_SKIPPER: skippers, D_LOCATION: origins, D_DATE: new_dates}
    report = _report(spark, "csv", _count(lines), _count(staged),
                     {"novos_barcos": vessels, "novos_condutores": skippers, "novas_localizacoes": origins,
                      "novas_datas": new_dates})
    return LoadPlan(facts, members, report)


def _attach_member(rows: DataFrame, mapping: DataFrame, spec, columns: dict[str, str], as_name: str) -> DataFrame:
    """Join each row to its member id through the normalised natural key.

    The mapping has one row per distinct key.  A key carried by a large share
    of rows (one ferry sails a tenth of all voyages) is split across tasks by
    adaptive execution's skew handling, or the join becomes a broadcast when
    the mapping turns out small at runtime.
    """
    names = key_names(spec)
    keyed = rows.select("*", *normalised_key(spec, {a: F.col(c) for a, c in columns.items()}))
    ids = mapping.select(*names, F.col(spec.key).alias(as_name))
    return keyed.join(ids, names, "left").drop(*names)


# -- enrichment -----------------------------------------------------------

def enrich(wh: Warehouse, raw_lines: DataFrame, label: str = "enrich") -> LoadResult:
    """Overwrite sea state and distance of facts named in the conditions file.

    Every line's id and distance must parse, else nothing is written.  The
    last line per id wins even when its label is unknown (the state becomes
    NULL).  Ids that are not facts do nothing; no fact is inserted.  Only the
    files that hold a named fact are rewritten.
    """
    spark = wh.spark
    lines = condition_lines(raw_lines)
    raise_if_any(condition_failures(lines, include_labels=False), "malformed conditions lines")
    winners = wh.stage(winning_conditions(lines), "conditions")
    raise_if_any(
        winners.where(F.col("distancia_km").isNull()).select("id_viagem", "_dist_exact"),
        "distances that do not fit decimal(10,1)",
    )
    updates = winners.select(F.col("id_viagem").alias("idviagem"), "estado_mar", "distancia_km")
    matched = wh.files_with(FACT, updates, "idviagem")
    touched = list(matched)
    applied = spark.range(1).select(F.lit(sum(matched.values())).cast("bigint").alias("n"))
    report = _report(spark, "enrich", _count(lines), applied, {})
    if not touched:
        wh = wh.commit(label=label, extra={"cargas": report})
        return LoadResult(wh, report)
    facts = replace(wh, tables={FACT: tuple(touched)}).fact
    path = wh.write(FACT, update_matched(facts, updates, "idviagem", ["estado_mar", "distancia_km"]))
    written = wh.written(FACT, path)
    found = [key_report(written, written.limit(0), FACT), row_report(written, FACT, required=tuple(FOREIGN_KEYS))]
    dims = {t: wh.read(t) for t in DIMENSION_TABLES}
    raise_if_any(union_all([*found, _dangling(references_of(written), dims)]), "enriched facts not committed")
    return LoadResult(wh.commit_rewritten(FACT, touched, path, label, {"cargas": report}), report)


def load_reports(wh: Warehouse) -> DataFrame:
    """Every load report committed up to this snapshot."""
    found = wh.extras("cargas")
    if found is None:
        raise IntegrityError("no load has been committed to this warehouse")
    return found

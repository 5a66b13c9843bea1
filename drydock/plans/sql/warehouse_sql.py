"""Reference SQL (DuckDB) for the loads and the reports over the warehouse.

The standard run is stated as one chain of common table expressions over
the source tables: the operational load into an empty warehouse, the voyage
file after it, the conditions file last.  Each query constant below selects
from that chain.  The text is assembled once, at import, from the parsing
rules, so every constant is plain SQL.
"""

from __future__ import annotations

# White space removed by "strip blanks" (the Unicode white-space set).
BLANKS = (
    "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
DECIMAL_RE = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
KEY_FLOOR = 1_000_000_000_000_000


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{BLANKS}+|{BLANKS}+$', '', 'g')"


def _int(x: str, t: str = "BIGINT") -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+$') THEN TRY_CAST({s} AS {t}) END)"


def _dec(x: str) -> str:
    s = f"replace({_strip(x)}, ',', '.')"
    return f"(CASE WHEN regexp_matches({s}, '{DECIMAL_RE}') THEN TRY_CAST({s} AS DECIMAL(20,6)) END)"


def _date(x: str) -> str:
    return (f"(CASE WHEN regexp_matches({x}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
            f"THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END)")


def _draw(column: str, *parts: str) -> str:
    text = " || '|' || ".join(["'drydock'", f"'{column}'", *[f"CAST({p} AS VARCHAR)" for p in parts]])
    return f"('0x' || substr(md5({text}), 1, 8))::UBIGINT::BIGINT"


def _sea_state(x: str) -> str:
    lab = f"lower({x})"
    return (f"(CASE WHEN contains({lab}, 'muito calmo') THEN 1 WHEN contains({lab}, 'calmo') THEN 2 "
            f"WHEN contains({lab}, 'moderado') THEN 3 WHEN contains({lab}, 'agitado') THEN 4 "
            f"WHEN contains({lab}, 'tempest') THEN 5 END)")


FACT_COLUMNS = (
    "idviagem, d_barco_idbarco, d_condutor_idcondutor, d_localizacao_idlocalizacao, d_tempo_partida, "
    "d_tempo_chegada, receita_taxas_eur, num_contentores, peso_total_contentores_kg, teu_total, "
    "duracao_viagem_horas, estado_mar, distancia_km"
)

EXTRACT_CTES = """
x_dest AS (SELECT idlocalizacao AS id_destino, cidade AS cidade_destino, pais AS pais_destino
           FROM localizacao WHERE lower(rtrim(cidade)) = 'figfoz'),
x_orig AS (SELECT idlocalizacao AS id_origem, cidade AS cidade_origem, pais AS pais_origem FROM localizacao),
x_c AS (SELECT viagem_idviagem, count(DISTINCT idcontentor) AS n, sum(pesocontentor) AS w, count(*) AS nr
        FROM contentores GROUP BY viagem_idviagem),
x_t AS (SELECT viagem_idviagem, sum(valor) AS r, count(*) AS nr FROM taxas GROUP BY viagem_idviagem),
ext AS (
  SELECT v.idviagem, v.datapartida, v.datachegada, o.id_origem, o.cidade_origem, o.pais_origem,
         d.id_destino, b.idbarco, b.nomebarco, b.tamanhobarco, b.paisbarco, b.tipobarco, b.capacidadeteu,
         e.nomeempresabarco, k.idcondutor, k.nomecondutor, k.idadecondutor, k.certificacao,
         coalesce(x_c.n, 0) AS num_contentores,
         coalesce(x_c.w, 0) AS peso_plain, coalesce(x_t.r, 0) AS receita_plain,
         coalesce(x_c.w, 0) * greatest(coalesce(x_t.nr, 0), 1) AS peso_fanout,
         coalesce(x_t.r, 0) * greatest(coalesce(x_c.nr, 0), 1) AS receita_fanout,
         date_sub('hour', v.datapartida, v.datachegada) AS horas
  FROM viagem v
  JOIN x_dest d ON v.localizacao_idlocalizacao1 = d.id_destino
  JOIN x_orig o ON v.localizacao_idlocalizacao = o.id_origem
  JOIN barco b ON v.barco_idbarco = b.idbarco
  JOIN empresabarco e ON b.empresabarco_idempresabarco = e.idempresabarco
  JOIN condutor k ON v.condutor_idcondutor = k.idcondutor
  LEFT JOIN x_c ON x_c.viagem_idviagem = v.idviagem
  LEFT JOIN x_t ON x_t.viagem_idviagem = v.idviagem
  WHERE lower(rtrim(v.status)) = 'concluida'
)"""

OPERATIONAL_CTES_TEMPLATE = """
op_vessels AS (SELECT DISTINCT idbarco, nomebarco AS nome, tipobarco AS tipo, tamanhobarco AS tamanho,
               paisbarco AS pais, capacidadeteu, nomeempresabarco AS nomeempresa FROM ext),
op_skippers AS (SELECT DISTINCT idcondutor, nomecondutor AS nome,
                CASE WHEN {sex_draw} < 2147483648 THEN 'M' ELSE 'F' END AS sexo,
                idadecondutor AS idade, certificacao FROM ext),
op_locations AS (SELECT DISTINCT id_origem AS idlocalizacao, cidade_origem AS cidade, pais_origem AS pais FROM ext),
op_use AS (SELECT CAST(datapartida AS DATE) AS d, idviagem * 2 AS o FROM ext
           UNION ALL SELECT CAST(datachegada AS DATE), idviagem * 2 + 1 FROM ext),
op_dates AS (SELECT d AS datacompleta, CAST(row_number() OVER (ORDER BY min(o)) AS BIGINT) AS idtempo
             FROM op_use WHERE d IS NOT NULL GROUP BY d),
op_facts AS (
  SELECT e.idviagem, e.idbarco AS d_barco_idbarco, e.idcondutor AS d_condutor_idcondutor,
         e.id_origem AS d_localizacao_idlocalizacao, CAST(dp.idtempo AS INT) AS d_tempo_partida,
         CAST(da.idtempo AS INT) AS d_tempo_chegada,
         CAST(e.receita_{mode} AS DECIMAL(12,2)) AS receita_taxas_eur, CAST(e.num_contentores AS INT) AS num_contentores,
         CAST(e.peso_{mode} AS DECIMAL(12,3)) AS peso_total_contentores_kg,
         CAST(coalesce(e.capacidadeteu, 0) AS INT) AS teu_total,
         CAST(coalesce(e.horas, 0) AS DECIMAL(10,2)) AS duracao_viagem_horas,
         CAST(NULL AS INT) AS estado_mar, CAST(NULL AS DECIMAL(10,1)) AS distancia_km
  FROM ext e JOIN op_dates dp ON dp.datacompleta = CAST(e.datapartida AS DATE)
  JOIN op_dates da ON da.datacompleta = CAST(e.datachegada AS DATE)
)"""

# The voyage-file load over a warehouse given by {facts}, {vessels},
# {skippers}, {locations} and {dates}; {p} prefixes the names it defines and
# {vstart}/{sstart}/{lstart} are the keys after which members are minted.
FILE_CTES_TEMPLATE = """
{p}lines AS (SELECT linha, coalesce(idviagem, '') AS idviagem, coalesce(datapartida, '') AS datapartida,
  coalesce(datachegada, '') AS datachegada, coalesce(taxa, '') AS taxa,
  coalesce(numerocontentores, '') AS numerocontentores, coalesce(peso, '') AS peso,
  coalesce(capacidadeteu, '') AS capacidadeteu, coalesce(nomebarco, '') AS nomebarco,
  coalesce(tipobarco, '') AS tipobarco, coalesce(nomecondutor, '') AS nomecondutor,
  coalesce(idadecondutor, '') AS idadecondutor, coalesce(certificacao, '') AS certificacao,
  coalesce(sexo, '') AS sexo, coalesce(cidade_origem, '') AS cidade_origem,
  coalesce(pais_origem, '') AS pais_origem FROM viagens_csv),
{p}ids AS (SELECT *, {id_parse} AS _id FROM {p}lines),
{p}first AS (SELECT * FROM {p}ids WHERE _id IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY _id ORDER BY linha) = 1),
{p}kept AS (SELECT * FROM {p}first WHERE _id NOT IN (SELECT idviagem FROM {facts})),
{p}typed AS (SELECT linha, _id AS idviagem, {dep} AS datapartida, {arr} AS datachegada, {taxa} AS taxa,
  {ncont} AS numerocontentores, {peso} AS peso, {cap} AS capacidadeteu, nomebarco, tipobarco, nomecondutor,
  {idade} AS idadecondutor, certificacao, upper({sexo}) AS sexo, cidade_origem, pais_origem FROM {p}kept),
{p}v_lookup AS (SELECT lower(rtrim(nome)) AS k0, lower(rtrim(tipo)) AS k1, capacidadeteu AS k2, min(idbarco) AS id
  FROM {vessels} WHERE nome IS NOT NULL AND tipo IS NOT NULL AND capacidadeteu IS NOT NULL GROUP BY 1, 2, 3),
{p}v_cand AS (SELECT lower(rtrim(nomebarco)) AS k0, lower(rtrim(tipobarco)) AS k1, capacidadeteu AS k2,
  min(linha) AS first_linha, arg_min(nomebarco, linha) AS nome, arg_min(tipobarco, linha) AS tipo,
  arg_min(pais_origem, linha) AS pais FROM {p}typed GROUP BY 1, 2, 3),
{p}v_new AS (SELECT c.*, {vstart} + row_number() OVER (ORDER BY c.first_linha) AS idbarco
  FROM {p}v_cand c LEFT JOIN {p}v_lookup l ON l.k0 = c.k0 AND l.k1 = c.k1 AND l.k2 = c.k2 WHERE l.id IS NULL),
{p}v_map AS (SELECT k0, k1, k2, id FROM {p}v_lookup UNION ALL SELECT k0, k1, k2, idbarco FROM {p}v_new),
{p}s_lookup AS (SELECT lower(rtrim(nome)) AS k0, idade AS k1, lower(rtrim(certificacao)) AS k2, min(idcondutor) AS id
  FROM {skippers} WHERE nome IS NOT NULL AND idade IS NOT NULL AND certificacao IS NOT NULL GROUP BY 1, 2, 3),
{p}s_cand AS (SELECT lower(rtrim(nomecondutor)) AS k0, idadecondutor AS k1, lower(rtrim(certificacao)) AS k2,
  min(linha) AS first_linha, arg_min(nomecondutor, linha) AS nome, arg_min(sexo, linha) AS sexo,
  arg_min(certificacao, linha) AS certificacao FROM {p}typed GROUP BY 1, 2, 3),
{p}s_new AS (SELECT c.*, {sstart} + row_number() OVER (ORDER BY c.first_linha) AS idcondutor
  FROM {p}s_cand c LEFT JOIN {p}s_lookup l ON l.k0 = c.k0 AND l.k1 = c.k1 AND l.k2 = c.k2 WHERE l.id IS NULL),
{p}s_map AS (SELECT k0, k1, k2, id FROM {p}s_lookup UNION ALL SELECT k0, k1, k2, idcondutor FROM {p}s_new),
{p}l_lookup AS (SELECT lower(rtrim(cidade)) AS k0, lower(rtrim(pais)) AS k1, min(idlocalizacao) AS id
  FROM {locations} WHERE cidade IS NOT NULL AND pais IS NOT NULL GROUP BY 1, 2),
{p}l_cand AS (SELECT lower(rtrim(cidade_origem)) AS k0, lower(rtrim(pais_origem)) AS k1, min(linha) AS first_linha,
  arg_min(cidade_origem, linha) AS cidade, arg_min(pais_origem, linha) AS pais FROM {p}typed GROUP BY 1, 2),
{p}l_new AS (SELECT c.*, {lstart} + row_number() OVER (ORDER BY c.first_linha) AS idlocalizacao
  FROM {p}l_cand c LEFT JOIN {p}l_lookup l ON l.k0 = c.k0 AND l.k1 = c.k1 WHERE l.id IS NULL),
{p}l_map AS (SELECT k0, k1, id FROM {p}l_lookup UNION ALL SELECT k0, k1, idlocalizacao FROM {p}l_new),
{p}use AS (SELECT datapartida AS d, linha * 2 AS o FROM {p}typed UNION ALL SELECT datachegada, linha * 2 + 1 FROM {p}typed),
{p}new_dates AS (SELECT d AS datacompleta,
  (SELECT coalesce(max(idtempo), 0) FROM {dates}) + row_number() OVER (ORDER BY min(o)) AS idtempo
  FROM {p}use WHERE d NOT IN (SELECT datacompleta FROM {dates}) GROUP BY d),
{p}all_dates AS (SELECT datacompleta, idtempo FROM {dates} UNION ALL SELECT datacompleta, idtempo FROM {p}new_dates),
{p}facts AS (
  SELECT t.idviagem, vm.id AS d_barco_idbarco, sm.id AS d_condutor_idcondutor, lm.id AS d_localizacao_idlocalizacao,
         CAST(dp.idtempo AS INT) AS d_tempo_partida, CAST(da.idtempo AS INT) AS d_tempo_chegada,
         CAST(t.taxa * 0.86 AS DECIMAL(12,2)) AS receita_taxas_eur, CAST(t.numerocontentores AS INT) AS num_contentores,
         CAST(t.peso AS DECIMAL(12,3)) AS peso_total_contentores_kg, CAST(t.capacidadeteu AS INT) AS teu_total,
         CAST((t.datachegada - t.datapartida) * 24 AS DECIMAL(10,2)) AS duracao_viagem_horas,
         CAST(NULL AS INT) AS estado_mar, CAST(NULL AS DECIMAL(10,1)) AS distancia_km
  FROM {p}typed t
  JOIN {p}v_map vm ON vm.k0 = lower(rtrim(t.nomebarco)) AND vm.k1 = lower(rtrim(t.tipobarco)) AND vm.k2 = t.capacidadeteu
  JOIN {p}s_map sm ON sm.k0 = lower(rtrim(t.nomecondutor)) AND sm.k1 = t.idadecondutor
                   AND sm.k2 = lower(rtrim(t.certificacao))
  JOIN {p}l_map lm ON lm.k0 = lower(rtrim(t.cidade_origem)) AND lm.k1 = lower(rtrim(t.pais_origem))
  JOIN {p}all_dates dp ON dp.datacompleta = t.datapartida
  JOIN {p}all_dates da ON da.datacompleta = t.datachegada
),
{p}vessels AS (SELECT idbarco, nome, tipo, tamanho, pais, capacidadeteu, nomeempresa FROM {vessels}
  UNION ALL SELECT idbarco, nome, tipo,
    CAST(CAST(700 + (6600 * {size_draw} + 4294967296) // 8589934592 AS DECIMAL(10,0)) / 10 AS DECIMAL(10,2)),
    pais, k2, 'Empresa Desconhecida (csv)' FROM {p}v_new),
{p}skippers AS (SELECT idcondutor, nome, sexo, idade, certificacao FROM {skippers}
  UNION ALL SELECT idcondutor, nome, sexo, k1, certificacao FROM {p}s_new),
{p}locations AS (SELECT idlocalizacao, cidade, pais FROM {locations}
  UNION ALL SELECT idlocalizacao, cidade, pais FROM {p}l_new),
{p}dates AS (SELECT datacompleta, idtempo FROM {p}all_dates),
{p}all_facts AS (SELECT {fact_columns} FROM {facts} UNION ALL SELECT {fact_columns} FROM {p}facts)"""

ENRICH_CTES = f"""
cond AS (SELECT linha, coalesce(id_viagem, '') AS id_viagem, coalesce(estado_mar, '') AS estado_mar,
         coalesce(distancia_km, '') AS distancia_km FROM condicoes_csv),
cond_p AS (SELECT linha, {_int('id_viagem')} AS _id, {_sea_state('estado_mar')} AS estado,
           {_dec('distancia_km')} AS dist FROM cond),
cond_win AS (SELECT _id, linha, count(*) OVER (PARTITION BY _id) AS linhas, CAST(estado AS INT) AS estado_mar,
             CAST(dist AS DECIMAL(10,1)) AS distancia_km FROM cond_p
             QUALIFY row_number() OVER (PARTITION BY _id ORDER BY linha DESC) = 1),
enriched AS (SELECT f.idviagem, f.d_barco_idbarco, f.d_condutor_idcondutor, f.d_localizacao_idlocalizacao,
  f.d_tempo_partida, f.d_tempo_chegada, f.receita_taxas_eur, f.num_contentores, f.peso_total_contentores_kg,
  f.teu_total, f.duracao_viagem_horas,
  CASE WHEN w._id IS NOT NULL THEN w.estado_mar ELSE f.estado_mar END AS estado_mar,
  CASE WHEN w._id IS NOT NULL THEN w.distancia_km ELSE f.distancia_km END AS distancia_km
  FROM csv_all_facts f LEFT JOIN cond_win w ON w._id = f.idviagem)"""


def _file_ctes(p: str, facts: str, vessels: str, skippers: str, locations: str, dates: str,
               floor: int | None = None) -> str:
    def start(table: str, key: str) -> str:
        if floor is None:
            return f"(SELECT coalesce(max({key}), 0) FROM {table})"
        return f"(SELECT greatest({floor - 1}, coalesce(max({key}) FILTER (WHERE {key} >= {floor}), {floor - 1})) FROM {table})"

    return FILE_CTES_TEMPLATE.format(
        p=p, facts=facts, vessels=vessels, skippers=skippers, locations=locations, dates=dates,
        vstart=start(vessels, "idbarco"), sstart=start(skippers, "idcondutor"), lstart=start(locations, "idlocalizacao"),
        id_parse=_int("idviagem"), dep=_date("datapartida"), arr=_date("datachegada"), taxa=_dec("taxa"),
        ncont=_int("numerocontentores", "INT"), peso=_dec("peso"), cap=_int("capacidadeteu", "INT"),
        idade=_int("idadecondutor", "INT"), sexo=_strip("sexo"), size_draw=_draw("tamanho", "k0", "k1", "k2"),
        fact_columns=FACT_COLUMNS,
    )


_OPERATIONAL = OPERATIONAL_CTES_TEMPLATE.format(sex_draw=_draw("sexo", "idcondutor"), mode="plain")
_OPERATIONAL_FANOUT = OPERATIONAL_CTES_TEMPLATE.format(sex_draw=_draw("sexo", "idcondutor"), mode="fanout")
_AFTER_OPERATIONAL = _file_ctes("csv_", "op_facts", "op_vessels", "op_skippers", "op_locations", "op_dates")
_EMPTY = """
e_facts AS (SELECT * FROM op_facts WHERE false), e_vessels AS (SELECT * FROM op_vessels WHERE false),
e_skippers AS (SELECT * FROM op_skippers WHERE false), e_locations AS (SELECT * FROM op_locations WHERE false),
e_dates AS (SELECT * FROM op_dates WHERE false)"""

# The whole standard run: operational load, voyage file, conditions file.
STANDARD_RUN_CTES = "WITH" + ",".join([EXTRACT_CTES, _OPERATIONAL, _AFTER_OPERATIONAL, ENRICH_CTES])
# The operational load storing the double join's inflated totals.
FANOUT_CTES = "WITH" + ",".join([EXTRACT_CTES, _OPERATIONAL_FANOUT])
# The voyage file loaded into an empty warehouse.
FILE_ONLY_CTES = "WITH" + ",".join([
    EXTRACT_CTES, _OPERATIONAL, _EMPTY, _file_ctes("f_", "e_facts", "e_vessels", "e_skippers", "e_locations", "e_dates")
])
# The operational load, then the voyage file minting keys from the floor.
KEY_FLOOR_CTES = "WITH" + ",".join([
    EXTRACT_CTES, _OPERATIONAL,
    _file_ctes("csv_", "op_facts", "op_vessels", "op_skippers", "op_locations", "op_dates", floor=KEY_FLOOR),
])

ETL_OPERATIONAL = STANDARD_RUN_CTES + f"\nSELECT {FACT_COLUMNS} FROM op_facts"
ETL_OPERATIONAL_FANOUT = FANOUT_CTES + f"\nSELECT {FACT_COLUMNS} FROM op_facts"
ETL_CSV = FILE_ONLY_CTES + f"\nSELECT {FACT_COLUMNS} FROM f_facts"
ETL_CSV_AFTER_OPERATIONAL = STANDARD_RUN_CTES + f"\nSELECT {FACT_COLUMNS} FROM csv_all_facts"
ETL_CSV_WITH_KEY_FLOOR = KEY_FLOOR_CTES + f"\nSELECT {FACT_COLUMNS} FROM csv_all_facts"
ETL_ENRICH = STANDARD_RUN_CTES + f"\nSELECT {FACT_COLUMNS} FROM enriched"
DIM_VESSEL_AFTER_LOADS = STANDARD_RUN_CTES + "\nSELECT idbarco, nome, tipo, tamanho, pais, capacidadeteu, nomeempresa FROM csv_vessels"
DIM_SKIPPER_AFTER_LOADS = STANDARD_RUN_CTES + "\nSELECT idcondutor, nome, sexo, idade, certificacao FROM csv_skippers"
DIM_LOCATION_AFTER_LOADS = STANDARD_RUN_CTES + "\nSELECT idlocalizacao, cidade, pais FROM csv_locations"
DIM_DATE_AFTER_LOADS = STANDARD_RUN_CTES + """
SELECT CAST(idtempo AS INT) AS idtempo, datacompleta, CAST(day(datacompleta) AS INT) AS dia,
       CAST(month(datacompleta) AS INT) AS mes, CAST(year(datacompleta) AS INT) AS ano,
       CAST(quarter(datacompleta) AS INT) AS trimestre,
       CAST(CASE WHEN month(datacompleta) <= 6 THEN 1 ELSE 2 END AS INT) AS semestre
FROM csv_dates"""
STAGE_CONDITIONS = STANDARD_RUN_CTES + """
SELECT _id AS id_viagem, linha, linhas, estado_mar, distancia_km FROM cond_win"""

# Reports over the enriched warehouse.
_BY_DEPARTURE = """
, fd AS (SELECT f.*, CAST(year(d.datacompleta) AS INT) AS ano, CAST(month(d.datacompleta) AS INT) AS mes
         FROM enriched f LEFT JOIN csv_dates d ON d.idtempo = f.d_tempo_partida)"""

VOYAGES_PER_YEAR = STANDARD_RUN_CTES + _BY_DEPARTURE + """
SELECT ano, count(*) AS viagens, CAST(sum(receita_taxas_eur) AS DECIMAL(22,2)) AS receita,
       CAST(sum(peso_total_contentores_kg) AS DECIMAL(22,3)) AS peso, CAST(sum(num_contentores) AS BIGINT) AS contentores
FROM fd GROUP BY ano"""

RUNNING_VOYAGES_BY_MONTH = STANDARD_RUN_CTES + _BY_DEPARTURE + """
SELECT ano, mes, count(*) AS viagens,
       CAST(sum(count(*)) OVER (ORDER BY ano, mes ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS acumulado
FROM fd GROUP BY ano, mes"""

SEA_STATE_PIVOT_BY_MONTH = STANDARD_RUN_CTES + _BY_DEPARTURE + """
SELECT ano, mes, count(*) FILTER (WHERE estado_mar = 1) AS estado_1, count(*) FILTER (WHERE estado_mar = 2) AS estado_2,
       count(*) FILTER (WHERE estado_mar = 3) AS estado_3, count(*) FILTER (WHERE estado_mar = 4) AS estado_4,
       count(*) FILTER (WHERE estado_mar = 5) AS estado_5, count(*) FILTER (WHERE estado_mar IS NULL) AS sem_estado
FROM fd GROUP BY ano, mes"""

GROWTH_FORECAST = STANDARD_RUN_CTES + _BY_DEPARTURE + """
, s AS (SELECT count(*) AS n, min(ano) AS lo, max(ano) AS hi FROM fd)
SELECT CAST(n AS BIGINT) AS total_viagens, lo AS ano_min, hi AS ano_max,
       CAST(coalesce(hi - lo + 1, 1) AS INT) AS anos_historico,
       n / coalesce(hi - lo + 1, 1) AS viagens_por_ano,
       n / coalesce(hi - lo + 1, 1) * 5.0 AS viagens_5_anos,
       n / coalesce(hi - lo + 1, 1) * 5.0 * 100.0 / 1048576.0 AS mb_5_anos
FROM s"""

CHECK_FOREIGN_KEYS = STANDARD_RUN_CTES + """
, fk AS (
  SELECT 'd_barco_idbarco' AS coluna, d_barco_idbarco AS valor FROM enriched
    WHERE d_barco_idbarco IS NOT NULL AND d_barco_idbarco NOT IN (SELECT idbarco FROM csv_vessels)
  UNION ALL SELECT 'd_condutor_idcondutor', d_condutor_idcondutor FROM enriched
    WHERE d_condutor_idcondutor IS NOT NULL AND d_condutor_idcondutor NOT IN (SELECT idcondutor FROM csv_skippers)
  UNION ALL SELECT 'd_localizacao_idlocalizacao', d_localizacao_idlocalizacao FROM enriched
    WHERE d_localizacao_idlocalizacao IS NOT NULL
      AND d_localizacao_idlocalizacao NOT IN (SELECT idlocalizacao FROM csv_locations)
  UNION ALL SELECT 'd_tempo_partida', d_tempo_partida FROM enriched
    WHERE d_tempo_partida IS NOT NULL AND d_tempo_partida NOT IN (SELECT idtempo FROM csv_dates)
  UNION ALL SELECT 'd_tempo_chegada', d_tempo_chegada FROM enriched
    WHERE d_tempo_chegada IS NOT NULL AND d_tempo_chegada NOT IN (SELECT idtempo FROM csv_dates))
SELECT coluna, CAST(valor AS BIGINT) AS valor, count(*) AS factos FROM fk GROUP BY ALL"""

LOAD_SUMMARY = STANDARD_RUN_CTES + """
SELECT 'operational' AS carga, (SELECT count(*) FROM ext) AS lidas, (SELECT count(*) FROM op_facts) AS aplicadas,
       (SELECT count(*) FROM ext) - (SELECT count(*) FROM op_facts) AS ignoradas,
       (SELECT count(*) FROM op_vessels) AS novos_barcos, (SELECT count(*) FROM op_skippers) AS novos_condutores,
       (SELECT count(*) FROM op_locations) AS novas_localizacoes, (SELECT count(*) FROM op_dates) AS novas_datas
UNION ALL
SELECT 'csv', (SELECT count(*) FROM viagens_csv), (SELECT count(*) FROM csv_facts),
       (SELECT count(*) FROM viagens_csv) - (SELECT count(*) FROM csv_facts),
       (SELECT count(*) FROM csv_v_new), (SELECT count(*) FROM csv_s_new), (SELECT count(*) FROM csv_l_new),
       (SELECT count(*) FROM csv_new_dates)
UNION ALL
SELECT 'enrich', (SELECT count(*) FROM condicoes_csv),
       (SELECT count(*) FROM cond_win WHERE _id IN (SELECT idviagem FROM csv_all_facts)),
       (SELECT count(*) FROM condicoes_csv) - (SELECT count(*) FROM cond_win WHERE _id IN (SELECT idviagem FROM csv_all_facts)),
       0, 0, 0, 0"""

SEA_STATE_BY_ORIGIN_QUARTER = STANDARD_RUN_CTES + """
, sq AS (
  SELECT f.d_localizacao_idlocalizacao AS origem, l.cidade AS cidade_origem, l.pais AS pais_origem,
         CAST(quarter(d.datacompleta) AS INT) AS trimestre, f.estado_mar
  FROM enriched f
  LEFT JOIN csv_dates d ON d.idtempo = f.d_tempo_partida
  LEFT JOIN csv_locations l ON l.idlocalizacao = f.d_localizacao_idlocalizacao
  WHERE f.distancia_km IS NOT NULL)
, g AS (
  SELECT origem, cidade_origem, pais_origem, trimestre, count(*) AS viagens,
         count(*) FILTER (WHERE estado_mar = 1) AS estado_1, count(*) FILTER (WHERE estado_mar = 2) AS estado_2,
         count(*) FILTER (WHERE estado_mar = 3) AS estado_3, count(*) FILTER (WHERE estado_mar = 4) AS estado_4,
         count(*) FILTER (WHERE estado_mar = 5) AS estado_5, count(*) FILTER (WHERE estado_mar IS NULL) AS sem_estado
  FROM sq GROUP BY ALL)
, per_state AS (
  SELECT origem, trimestre, estado_mar, count(*) AS n FROM sq WHERE estado_mar IS NOT NULL GROUP BY ALL)
, best AS (
  SELECT origem, trimestre, estado_mar AS moda, n FROM (
    SELECT *, row_number() OVER (PARTITION BY origem, trimestre ORDER BY n DESC, estado_mar) AS r FROM per_state)
  WHERE r = 1)
SELECT g.origem, g.cidade_origem, g.pais_origem, g.trimestre, g.viagens, g.estado_1, g.estado_2, g.estado_3,
       g.estado_4, g.estado_5, g.sem_estado, CAST(b.moda AS INT) AS moda,
       b.n / (g.viagens - g.sem_estado) AS parcela_moda
FROM g LEFT JOIN best b ON b.origem IS NOT DISTINCT FROM g.origem AND b.trimestre IS NOT DISTINCT FROM g.trimestre"""

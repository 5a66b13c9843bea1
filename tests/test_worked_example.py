"""A worked example small enough to check by hand: both loads, the conditions file and the forecast.  All rows are made up."""

import datetime as dt
from decimal import Decimal

from drydock.plans.extract import extract_voyages
from drydock.plans.forecast import growth_forecast
from drydock.plans.loads import enrich, load_operational, load_reports, load_voyage_file
from drydock.schema import CONDITIONS_FILE_FIELDS, FILE_SCHEMAS, SOURCE_SCHEMAS, VOYAGE_FILE_FIELDS
from drydock.sources.tables import SourceTables
from drydock.sources.warehouse import empty_warehouse


def at(text):
    return dt.datetime.fromisoformat(text)


SOURCE = {
    "localizacao": [(1, "figfoz", "Portugal"), (2, "Vigo", "Espanha"), (3, "Porto", "Portugal"), (4, "FigFoz", "Portugal")],
    "empresabarco": [(1, "Atlantica")],
    "barco": [(10, "Aurora", "cargueiro", Decimal("120.5"), "Portugal", 500, 1), (11, "Boreal", "tanque", Decimal(300), "Espanha", None, 1),
              (12, "Cometa", "cargueiro", Decimal(90), "Portugal", 200, 99)],
    "condutor": [(20, "Ana", 41, "A"), (21, "Rui", 35, "B")],
    "contentores": [(100, 1, Decimal("1000.5")), (101, 1, Decimal(2000))],
    "taxas": [(1, Decimal(10)), (1, Decimal(20)), (1, Decimal(30))],
    "viagem": [
        (1, at("2022-06-30"), at("2022-07-02"), "concluida", 2, 1, 10, 20), (2, at("2022-07-02"), at("2022-07-02"), "concluida", 3, 4, 11, 21),
        (3, at("2023-01-05"), at("2023-01-09"), "cancelada", 2, 1, 10, 20), (4, at("2023-02-01"), at("2023-02-03"), "concluida", 2, 3, 10, 20),
        (5, at("2023-03-01"), at("2023-03-02"), "concluida", 2, 1, 12, 20),
    ],
}
VOYAGES = """1;bad;bad;x;x;x;x;X;X;X;x;X;X;X;X
7;31/12/2023;2/1/2024;100,50;3;1500,25;500;AURORA;cargueiro;Ana;42;A; f ;vigo;Espanha
6;02/01/2024;01/01/2024;1,25;0;0;800;Delta;tanque;Rui;35;B;m;Brest;França
8;01/01/2024;02/01/2024;200;1;10.5;800;Delta;tanque;Ana;42;A;M;Porto;Portugal
7;01/01/2020;02/01/2020;999;9;9;900;Eco;tanque;Eva;30;C;F;Sines;Portugal"""
CONDITIONS = "1;Muito Calmo;120,5|2;calmo;80|7;Agitado;300.0|7; TEMPESTUOSO ;310.26|6;Moderado;40|6;desconhecido;50|99;Moderado;10"
FACTS = """1,10,20,2,1,2,60.00,2,3000.500,500,48.00,1,120.5
2,11,21,3,2,2,0.00,0,0.000,0,0.00,2,80.0
6,12,21,4,4,5,1.08,0,0.000,800,-24.00,None,50.0
7,10,22,2,3,4,86.43,3,1500.250,500,48.00,5,310.3
8,12,22,3,5,4,172.00,1,10.500,800,24.00,None,None"""


def lines(spark, name, fields, rows):
    columns = FILE_SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple({"linha": i, **dict(zip(fields, r.split(";")))}[c] for c in columns) for i, r in enumerate(rows)],
                                 FILE_SCHEMAS[name])


def test_the_worked_example(spark, scratch):
    src = SourceTables(**{name: spark.createDataFrame(rows, SOURCE_SCHEMAS[name]) for name, rows in SOURCE.items()})
    wh = load_operational(empty_warehouse(spark, scratch), src).warehouse
    wh = load_voyage_file(wh, lines(spark, "viagens_csv", VOYAGE_FILE_FIELDS, VOYAGES.split("\n"))).warehouse
    wh = enrich(wh, lines(spark, "condicoes_csv", CONDITIONS_FILE_FIELDS, CONDITIONS.split("|"))).warehouse
    assert [",".join(map(str, r)) for r in wh.fact.orderBy("idviagem").collect()] == FACTS.split("\n")
    vessels = {r.idbarco: r for r in wh.read("d_barco").collect()}
    assert set(vessels) == {10, 11, 12} and vessels[11].capacidadeteu is None
    assert (vessels[12].nome, vessels[12].pais) == ("Delta", "França") and 70 <= vessels[12].tamanho <= 400
    skippers = {r.idcondutor: r for r in wh.read("d_condutor").collect()}
    assert (skippers[22].nome, skippers[22].idade, skippers[22].sexo) == ("Ana", 42, "F") and set(skippers) == {20, 21, 22}
    assert {r.idlocalizacao: r.cidade for r in wh.read("d_localizacao").collect()} == {2: "Vigo", 3: "Porto", 4: "Brest"}
    assert {(r.idtempo, str(r.datacompleta), r.trimestre, r.semestre) for r in wh.read("d_tempo").collect()} == {
        (1, "2022-06-30", 2, 1), (2, "2022-07-02", 3, 2), (3, "2023-12-31", 4, 2), (4, "2024-01-02", 1, 1), (5, "2024-01-01", 1, 1)}
    assert {(r.lidas, r.aplicadas, r.ignoradas) for r in load_reports(wh).collect()} == {(2, 2, 0), (5, 3, 2), (7, 4, 3)}
    assert growth_forecast(wh).count() > 0
    inflated = extract_voyages(src, fanout=True).where("idviagem = 1").first()
    assert (inflated.receita_taxas_eur, inflated.peso_total_contentores_kg) == (Decimal("120.00"), Decimal("9001.500"))

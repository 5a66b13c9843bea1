"""Readers: delimited files by header name, with file positions."""

import os
import tempfile

from drydock.sources.delimited import read_conditions_file


def test_conditions_file_read_as_text(spark):
    folder = tempfile.mkdtemp(prefix="drydock-csv-")
    path = os.path.join(folder, "condicoes.csv")
    # made-up file: BOM, quoted comma decimal, an empty field, a short line, an extra column
    text = '﻿id_viagem,estado_mar,distancia_km,extra\n1,Muito Calmo,"120,5",x\n2,,80,y\n 7 ,AGITADO\n'
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = [tuple(r) for r in read_conditions_file(spark, path).orderBy("linha").collect()]
    assert rows == [(1, "1", "Muito Calmo", "120,5"), (2, "2", "", "80"), (3, " 7 ", "AGITADO", "")]

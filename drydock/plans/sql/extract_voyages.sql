-- Completed voyages into the home port with per-voyage container count,
-- weight and fee totals and whole-hour duration (DuckDB dialect).
WITH dest AS (
    SELECT idlocalizacao AS id_destino, cidade AS cidade_destino, pais AS pais_destino
    FROM localizacao WHERE lower(rtrim(cidade)) = 'figfoz'
), orig AS (
    SELECT idlocalizacao AS id_origem, cidade AS cidade_origem, pais AS pais_origem FROM localizacao
), c AS (
    SELECT viagem_idviagem, count(DISTINCT idcontentor) AS n, sum(pesocontentor) AS w
    FROM contentores GROUP BY viagem_idviagem
), t AS (
    SELECT viagem_idviagem, sum(valor) AS r FROM taxas GROUP BY viagem_idviagem
)
SELECT v.idviagem, v.datapartida, v.datachegada,
       o.id_origem, o.cidade_origem, o.pais_origem,
       d.id_destino, d.cidade_destino, d.pais_destino,
       b.idbarco, b.nomebarco, b.tamanhobarco, b.paisbarco, b.tipobarco, b.capacidadeteu,
       e.nomeempresabarco,
       k.idcondutor, k.nomecondutor, k.idadecondutor, k.certificacao,
       CAST(coalesce(c.n, 0) AS BIGINT) AS num_contentores,
       CAST(coalesce(c.w, 0) AS DECIMAL(22,3)) AS peso_total_contentores_kg,
       CAST(coalesce(t.r, 0) AS DECIMAL(22,2)) AS receita_taxas_eur,
       CAST(date_sub('hour', v.datapartida, v.datachegada) AS BIGINT) AS duracao_viagem_horas
FROM viagem v
JOIN dest d ON v.localizacao_idlocalizacao1 = d.id_destino
JOIN orig o ON v.localizacao_idlocalizacao = o.id_origem
JOIN barco b ON v.barco_idbarco = b.idbarco
JOIN empresabarco e ON b.empresabarco_idempresabarco = e.idempresabarco
JOIN condutor k ON v.condutor_idcondutor = k.idcondutor
LEFT JOIN c ON c.viagem_idviagem = v.idviagem
LEFT JOIN t ON t.viagem_idviagem = v.idviagem
WHERE lower(rtrim(v.status)) = 'concluida'

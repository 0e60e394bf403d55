SELECT ingest_month, count(*) AS "rows",
       count(*) FILTER (dollars IS NULL) AS null_valorfob,
       count(*) FILTER (dollars < 0) AS negative_valorfob,
       count(*) FILTER (coalesce(nit_exportador, '') = '') AS null_nit_exportador,
       count(DISTINCT [numero_serie]) / count(*) AS numero_serie_unique_ratio
FROM lines
GROUP BY ALL

-- A value is wrapped in a list so that null counts as one.
SELECT ingest_month, count(*), count(DISTINCT [numero_formulario]), count(DISTINCT [numero_serie]),
       count(DISTINCT [nit_exportador]), count(DISTINCT [subpartida]), count(DISTINCT source)
FROM lines
GROUP BY ALL

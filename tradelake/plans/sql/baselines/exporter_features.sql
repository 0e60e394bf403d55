SELECT nit_exportador, coalesce(sum(fob) FILTER (fob > 0), 0)::DOUBLE, count(*), count(DISTINCT pais_destino_final),
       count(DISTINCT subpartida), count(DISTINCT ingest_month)
FROM lines
WHERE nit_exportador <> ''
GROUP BY ALL

SELECT ingest_month, nit_exportador, razon_social_exportador, count(*) AS line_count, sum(fob)::DOUBLE AS total_fob
FROM lines
GROUP BY ALL

SELECT ingest_month[:4]::INTEGER AS year, nit_exportador, hs2,
       min(min(razon_social_exportador)) OVER (PARTITION BY nit_exportador) AS company_name,
       count(*) AS line_count, count(DISTINCT subpartida) AS product_count, sum(fob)::DOUBLE AS total_fob
FROM lines
GROUP BY 1, 2, 3

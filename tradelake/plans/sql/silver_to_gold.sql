SELECT 'total_fob_mes' AS gold_table, ingest_month, NULL::VARCHAR AS item, NULL::VARCHAR AS label,
       sum(fob)::DOUBLE AS total_fob
FROM lines GROUP BY ALL
UNION ALL
SELECT 'top_companies_by_month', ingest_month, nit_exportador, razon_social_exportador, sum(fob)::DOUBLE
FROM lines GROUP BY ALL
UNION ALL
SELECT 'top_destinations_by_month', ingest_month, pais_destino_final, NULL, sum(fob)::DOUBLE FROM lines GROUP BY ALL
UNION ALL
SELECT 'dim_empresa', NULL, nit_exportador, min(razon_social_exportador), NULL FROM lines GROUP BY ALL
UNION ALL
SELECT DISTINCT 'dim_pais', NULL, pais_destino_final, NULL, NULL FROM lines
UNION ALL
SELECT DISTINCT 'dim_producto', NULL, subpartida, hs2, NULL FROM lines

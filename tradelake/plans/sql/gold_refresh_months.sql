SELECT 'total_fob_mes' AS gold_table, ingest_month, NULL::VARCHAR AS item, NULL::VARCHAR AS label,
       sum(fob)::DOUBLE AS total_fob
FROM current_lines GROUP BY ALL
UNION ALL
SELECT 'top_companies_by_month', ingest_month, nit_exportador, razon_social_exportador, sum(fob)::DOUBLE
FROM current_lines GROUP BY ALL
UNION ALL
SELECT 'top_destinations_by_month', ingest_month, pais_destino_final, NULL, sum(fob)::DOUBLE
FROM current_lines GROUP BY ALL

WITH facts AS (
    SELECT 'total_fob_mes' AS gold_table, ingest_month, sum(fob) AS total FROM current_lines GROUP BY ingest_month
    UNION ALL
    SELECT 'top_companies_by_month', ingest_month, sum(fob)
    FROM lines GROUP BY ingest_month, nit_exportador, razon_social_exportador
    UNION ALL
    SELECT 'top_destinations_by_month', ingest_month, sum(fob) FROM lines GROUP BY ingest_month, pais_destino_final
),
names AS (
    SELECT unnest(['total_fob_mes', 'top_companies_by_month', 'top_destinations_by_month']) AS gold_table,
           max(ingest_month) AS report_month, coalesce(list(DISTINCT ingest_month), []) AS all_months
    FROM facts
),
held AS (
    SELECT names.*, list(DISTINCT ingest_month) AS own_months,
           count(*) FILTER (ingest_month = report_month) AS report_rows,
           (sum(total) FILTER (ingest_month = report_month))::DOUBLE AS report_fob
    FROM names LEFT JOIN facts USING (gold_table) GROUP BY ALL
)
SELECT gold_table, list_max(own_months) AS latest_month, report_month,
       report_month IS NOT NULL AND report_rows = 0 AS is_lagging,
       list_sort([key FOR key IN all_months IF NOT list_contains(own_months, key)]) AS missing_months,
       report_rows, report_fob
FROM held

WITH keys AS (
    SELECT ingest_month AS month_key, 'export' AS origin FROM export_lines
    UNION ALL SELECT ingest_month, 'resent' FROM resent_lines
    UNION ALL SELECT regexp_replace(trim(month_arg, ' '), '\.0+$', ''), 'run' FROM stage_runs
)
SELECT month_key, month_key[:4]::INTEGER AS year, month_key[5:]::INTEGER AS month,
       count(*) FILTER (origin = 'export') AS export_rows, count(*) FILTER (origin = 'resent') AS resent_rows,
       count(*) FILTER (origin = 'run') AS run_rows, month_key = max(month_key) OVER () AS is_latest
FROM keys
WHERE regexp_full_match(month_key, '\d{4}(0[1-9]|1[0-2])')
GROUP BY month_key

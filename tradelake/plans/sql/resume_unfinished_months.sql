WITH stages (position, stage) AS (
    VALUES (0, 'ingest_bronze'), (1, 'bronze_to_silver'), (2, 'quality_checks'), (3, 'silver_to_gold')
),
successes AS (
    SELECT regexp_replace(trim(month_arg, ' '), '\.0+$', '') AS ingest_month, position, max(ended_at) AS ended_at
    FROM stage_runs JOIN stages USING (stage)
    WHERE outcome = 'success' AND ended_at IS NOT NULL
    GROUP BY ALL
),
fresh AS (
    SELECT * FROM successes QUALIFY ended_at = max(ended_at) OVER (PARTITION BY ingest_month ORDER BY position)
),
stale AS (
    SELECT ingest_month, min(position) AS position
    FROM (SELECT ingest_month, unnest([1, 2, 3]) AS position FROM months) ANTI JOIN fresh USING (ingest_month, position)
    GROUP BY ALL
)
SELECT ingest_month, stage AS resume_from, count(*) AS line_count, sum(fob)::DOUBLE AS total_fob_usd
FROM stale JOIN stages USING (position) JOIN lines USING (ingest_month)
GROUP BY ALL

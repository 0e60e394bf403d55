WITH copies AS (
    SELECT ingest_month, source, fob, count(*) FILTER (NOT is_resent) AS stored, count(*) FILTER (is_resent) AS offered
    FROM all_lines GROUP BY ALL
)
SELECT ingest_month, sum(stored)::BIGINT AS lines_before, sum(offered)::BIGINT AS lines_offered,
       count(*) FILTER (stored = 0) AS lines_inserted, sum(greatest(stored, 1))::BIGINT AS lines_after,
       sum(fob * greatest(stored, 1))::DOUBLE AS total_fob_usd
FROM copies
GROUP BY ALL

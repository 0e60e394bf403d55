SELECT ingest_month, delivery_no, max(landed_at) AT TIME ZONE 'UTC' AS completed_at, count(*) AS line_count,
       sum(fob)::DOUBLE AS total_fob_usd,
       (sum(fob) - lag(sum(fob)) OVER (PARTITION BY ingest_month ORDER BY delivery_no))::DOUBLE AS revision_usd,
       delivery_no = max(delivery_no) OVER (PARTITION BY ingest_month) AS is_current
FROM all_lines
GROUP BY ingest_month, delivery_no

SELECT first(line_id ORDER BY landed_at, line_id) AS line_id,
       first(ingest_month ORDER BY landed_at, line_id) AS ingest_month,
       count(*) AS copy_count, count(DISTINCT ingest_month) AS month_count
FROM lines
GROUP BY source

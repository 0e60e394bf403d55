WITH readings AS (
    SELECT ingest_month, coalesce(dollars, 0) AS clean, coalesce(raw_dollars, 0) AS raw, token_sum
    FROM lines
)
SELECT ingest_month, count(*) AS line_count,
       fsum(clean) AS clean_total, fsum(raw) AS raw_total, fsum(token_sum) AS token_total,
       count(*) FILTER (abs(raw - clean) > 1e-7) AS raw_differs,
       count(*) FILTER (abs(token_sum - clean) > 1e-7) AS token_differs
FROM readings
GROUP BY ALL

WITH coded AS (SELECT line_id, hs2, ingest_month, fob FROM lines WHERE hs2 IS NOT NULL),
grid AS (
    SELECT hs2, unnest((SELECT list(DISTINCT ingest_month) FROM coded)) AS ingest_month
    FROM (SELECT DISTINCT hs2 FROM coded)
)
SELECT hs2, ingest_month, count(line_id) AS line_count, coalesce(sum(fob), 0)::DOUBLE AS total_fob,
       total_fob / nullif(sum(sum(fob)) OVER (PARTITION BY ingest_month), 0)::DOUBLE AS month_share
FROM grid LEFT JOIN coded USING (hs2, ingest_month)
GROUP BY hs2, ingest_month

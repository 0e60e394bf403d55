WITH judged AS (SELECT *, dollars IS NULL OR dollars < 0 OR coalesce(nit_exportador, '') = '' AS is_bad FROM lines)
SELECT ingest_month, count(*) AS line_count, count(*) FILTER (is_bad) AS bad_count,
       bad_count * 20 <= line_count AS is_published,
       CASE WHEN is_published THEN (sum(fob) FILTER (NOT is_bad))::DOUBLE END AS published_fob_usd
FROM judged
GROUP BY ingest_month

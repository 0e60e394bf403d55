WITH grid AS (
    SELECT hs2, unnest((SELECT list(ingest_month) FROM months)) AS ingest_month
    FROM (SELECT DISTINCT hs2 FROM lines WHERE hs2 IS NOT NULL)
),
series AS (
    SELECT hs2, ingest_month, coalesce(sum(fob), 0) AS value, avg(value) OVER (PARTITION BY hs2) AS overall_mean
    FROM grid LEFT JOIN lines USING (hs2, ingest_month)
    GROUP BY hs2, ingest_month
)
SELECT hs2, ingest_month[5:]::INTEGER AS calendar_month, count(*)::INTEGER AS year_count,
       avg(value)::DOUBLE AS mean_fob,
       mean_fob / nullif(any_value(overall_mean), 0)::DOUBLE AS seasonal_index
FROM series
GROUP BY 1, 2

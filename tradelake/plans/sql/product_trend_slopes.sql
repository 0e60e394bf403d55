WITH grid AS (
    SELECT subpartida, unnest((SELECT list(ingest_month) FROM months)) AS ingest_month
    FROM (SELECT DISTINCT subpartida FROM lines WHERE subpartida IS NOT NULL)
),
points AS (
    SELECT subpartida, ordinal AS x, coalesce(sum(fob), 0)::DOUBLE AS y, count(line_id) AS line_count
    FROM grid JOIN months USING (ingest_month) LEFT JOIN lines USING (subpartida, ingest_month)
    GROUP BY ALL
)
SELECT subpartida, (count(*) FILTER (line_count > 0))::INTEGER AS active_months, favg(y) AS mean_fob,
       CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared
FROM points
GROUP BY ALL

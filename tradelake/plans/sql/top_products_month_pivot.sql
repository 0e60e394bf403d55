WITH leaders AS (
    SELECT subpartida, row_number() OVER (ORDER BY coalesce(sum(fob), 0) DESC, subpartida) AS rank_no
    FROM lines WHERE subpartida IS NOT NULL GROUP BY subpartida QUALIFY rank_no <= 10
),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT ingest_month) FROM lines JOIN leaders USING (subpartida))) AS ingest_month
    FROM leaders
)
SELECT subpartida, ingest_month, rank_no, coalesce(sum(fob), 0)::DOUBLE AS total_fob
FROM grid LEFT JOIN lines USING (subpartida, ingest_month)
GROUP BY ALL

WITH companies AS (
    SELECT window_end.ingest_month, sum(fob) AS fob
    FROM lines
    JOIN months USING (ingest_month)
    JOIN months window_end ON months.months_back - window_end.months_back BETWEEN 0 AND 11
    WHERE nit_exportador IS NOT NULL AND razon_social_exportador IS NOT NULL
    GROUP BY window_end.ingest_month, nit_exportador, razon_social_exportador
    HAVING sum(fob) > 0
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY ingest_month ORDER BY fob) AS i,
           count(*) OVER (PARTITION BY ingest_month) AS n, sum(fob) OVER (PARTITION BY ingest_month) AS overall,
           sum(fob) OVER (PARTITION BY ingest_month ORDER BY fob DESC ROWS UNBOUNDED PRECEDING) - fob AS larger
    FROM companies
)
SELECT ingest_month, count(fob) AS company_count, sum((5 * larger < 4 * overall)::INTEGER)::BIGINT AS companies_to_80,
       sum((2 * i - n - 1) * fob)::DOUBLE / (count(fob) * sum(fob)::DOUBLE) AS gini
FROM months LEFT JOIN placed USING (ingest_month)
GROUP BY ALL

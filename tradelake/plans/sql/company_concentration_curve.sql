WITH companies AS (
    SELECT nit_exportador, razon_social_exportador, coalesce(sum(fob), 0) AS fob
    FROM lines JOIN months USING (ingest_month)
    WHERE months_back < 12 AND nit_exportador IS NOT NULL AND razon_social_exportador IS NOT NULL
    GROUP BY ALL
)
SELECT nit_exportador, razon_social_exportador, fob::DOUBLE AS total_fob, row_number() OVER curve AS rank_no,
       (sum(fob) OVER curve)::DOUBLE / nullif(sum(fob) OVER (), 0)::DOUBLE AS cum_share
FROM companies
WINDOW curve AS (ORDER BY fob DESC, nit_exportador, razon_social_exportador)

SELECT ingest_month, nit_exportador, razon_social_exportador, sum(fob)::DOUBLE AS total_fob,
       row_number() OVER (PARTITION BY ingest_month
                          ORDER BY sum(fob) DESC NULLS LAST, nit_exportador, razon_social_exportador) AS rank_no
FROM lines
GROUP BY 1, 2, 3

SELECT row_number() OVER (ORDER BY coalesce(sum(fob), 0) DESC, nit_exportador, razon_social_exportador) AS rank_no,
       ingest_month, nit_exportador, coalesce(razon_social_exportador, 'sin_nombre') AS company_label,
       coalesce(sum(fob), 0)::DOUBLE AS total_fob
FROM lines JOIN months USING (ingest_month)
WHERE months_back = 0
GROUP BY ingest_month, nit_exportador, razon_social_exportador
QUALIFY rank_no <= 10

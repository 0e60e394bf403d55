WITH monthly AS (
    SELECT nit_exportador, ingest_month, razon_social_exportador
    FROM export_lines
    WHERE nit_exportador <> '' AND razon_social_exportador <> ''
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY nit_exportador, ingest_month
                               ORDER BY count(*) DESC, razon_social_exportador) = 1
),
changes AS (
    SELECT * FROM monthly
    QUALIFY razon_social_exportador IS DISTINCT FROM
            lag(razon_social_exportador) OVER (PARTITION BY nit_exportador ORDER BY ingest_month)
)
SELECT nit_exportador, (row_number() OVER versions)::INTEGER AS version_no, razon_social_exportador,
       ingest_month AS valid_from, lead(ingest_month) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY nit_exportador ORDER BY ingest_month)

WITH serials AS (
    SELECT ingest_month, numero_formulario,
           nullif(try_cast(regexp_extract(numero_serie, '^(\d{1,9})(\.0)?$', 1) AS BIGINT), 0) AS serial
    FROM export_lines
    WHERE numero_formulario <> ''
)
SELECT ingest_month, numero_formulario, count(*) AS line_count, count(*) - count(serial) AS unreadable_count,
       count(serial) - count(DISTINCT serial) AS repeated_count,
       coalesce(max(serial), 0) - count(DISTINCT serial) AS missing_count
FROM serials
GROUP BY ALL
HAVING unreadable_count + repeated_count + missing_count > 0

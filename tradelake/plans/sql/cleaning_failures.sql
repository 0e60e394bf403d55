WITH fields AS (
    SELECT ingest_month,
           unnest(['valor_fob_usd', 'valor_fob_pesos', 'cantidad_unidades_fisicas', 'fecha_declaracion_exportacion'])
               AS field_name,
           unnest([valor_fob_usd, valor_fob_pesos, cantidad_unidades_fisicas, fecha_declaracion_exportacion]) AS text,
           unnest([dollars IS NOT NULL, pesos IS NOT NULL, quantity IS NOT NULL, declared IS NOT NULL]) AS is_readable
    FROM lines
)
SELECT ingest_month, field_name,
       count(*) FILTER (coalesce(text, '') = '') AS missing_count,
       count(*) FILTER (is_readable) AS readable_count,
       count(*) - missing_count - readable_count AS unreadable_count,
       count(*) FILTER (is_readable AND (text LIKE '%.%,%' OR regexp_matches(text, ',(\d{0,2}(\D|$)|\d{4})')))
           AS suspect_count
FROM fields
GROUP BY ingest_month, field_name

WITH parts AS (
    SELECT file_name,
           regexp_extract(lower(file_name), '^\d+_exportaciones_(\d{4})_([a-záéíóúñ]+)\.xlsx$',
                          ['digits', 'word']) AS part,
           list_position(['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre',
                          'octubre', 'noviembre', 'diciembre'],
                         replace(part['word'], 'setiembre', 'septiembre')) AS month_no
    FROM landing_files
)
SELECT file_name,
       CASE WHEN part.word = '' THEN 'bad_pattern' WHEN month_no IS NULL THEN 'unknown_month' ELSE 'ok' END AS verdict,
       CASE WHEN verdict = 'ok' THEN part.digits END AS year,
       lpad(month_no::VARCHAR, 2, '0') AS month,
       year || month AS yyyymm,
       year || '-' || month AS friendly_label
FROM parts

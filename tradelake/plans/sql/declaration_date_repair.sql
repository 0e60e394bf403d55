WITH forms AS (
    SELECT *, regexp_replace(fecha_declaracion_exportacion, '^[\s\v]+|[\s\v]+$', '', 'g') AS bare,
           regexp_extract_all(bare, '\d+') AS parts,
           CASE WHEN coalesce(bare, '') = '' THEN 'missing'
                WHEN regexp_full_match(bare, '\d{8}(\.0)?') THEN 'compact'
                WHEN regexp_full_match(bare, '(?s)\d{4}-\d{1,2}-\d{1,2}([ T].*)?') THEN 'iso'
                WHEN regexp_full_match(bare, '\d{1,2}/\d{1,2}/\d{4}') THEN 'day_first'
                WHEN regexp_full_match(bare, '\d{5}(\.\d+)?') THEN 'day_number'
                ELSE 'unknown' END AS layout,
           CASE layout WHEN 'compact' THEN try_strptime(parts[1], '%Y%m%d')
                       WHEN 'iso' THEN try_strptime(array_to_string(parts[:3], '-'), '%Y-%m-%d')
                       WHEN 'day_first' THEN try_strptime(bare, '%d/%m/%Y')
                       WHEN 'day_number' THEN DATE '1899-12-30' + parts[1]::INTEGER END::DATE AS named_day
    FROM lines
)
SELECT line_id, fecha_declaracion_exportacion, declared AS parsed_date, layout,
       if(year(named_day) > 0, named_day, NULL) AS repaired_date
FROM forms

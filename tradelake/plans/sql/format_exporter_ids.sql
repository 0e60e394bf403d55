WITH spellings AS (
    SELECT nit_exportador, count(*) AS line_count,
           try_cast(regexp_extract(nit_exportador, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1)
                    AS DECIMAL(38, 12)) AS number
    FROM export_lines GROUP BY nit_exportador
)
SELECT nit_exportador, coalesce(rtrim(rtrim(number::VARCHAR, '0'), '.'), nit_exportador, 'sin_nit') AS formatted_id,
       line_count, count(*) OVER (PARTITION BY formatted_id) AS spelling_count
FROM spellings

-- Lines with exact decimal amounts and parsed dates, the months present, and the landing data files.
WITH stripped AS NOT MATERIALIZED (
    SELECT *,
           [regexp_extract(text, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1)
            FOR text IN [replace(valor_fob_usd, ',', ''), replace(valor_fob_pesos, ',', ''),
                         replace(cantidad_unidades_fisicas, ',', ''), valor_fob_usd]] AS number_texts,
           [if(isfinite(number), number, NULL) FOR number IN try_cast(number_texts AS DOUBLE[])] AS numbers,
           regexp_extract_all(replace(valor_fob_usd, ',', '.'), '[-+]?[0-9]*\.?[0-9]+') AS tokens,
           regexp_extract(fecha_declaracion_exportacion, '^(\d{8}|\d{4}-\d\d-\d\d)$') AS date_text
    FROM (SELECT *, 0 AS delivery_no, false AS is_resent FROM export_lines
          UNION ALL BY NAME
          SELECT *, true AS is_resent FROM resent_lines)
),
all_lines AS NOT MATERIALIZED (
    SELECT *,
           try_cast(number_texts[1] AS DECIMAL(30, 10)) AS fob,
           numbers[1] AS dollars, numbers[2] AS pesos, numbers[3] AS quantity, numbers[4] AS raw_dollars,
           coalesce(list_sum(tokens::DOUBLE[]), 0) AS token_sum,
           if(date_text LIKE '0000%', NULL, try_strptime(replace(date_text, '-', ''), '%Y%m%d')::DATE) AS declared,
           subpartida[:2] AS hs2,
           [numero_formulario, numero_serie, fecha_declaracion_exportacion, nit_exportador, razon_social_exportador,
            pais_destino_final, subpartida, cantidad_unidades_fisicas, valor_fob_usd, valor_fob_pesos,
            descripcion_mercancia] AS source,
           sha256(unhex(array_to_string([coalesce(hex(text), 'FE') FOR text IN source], 'FF'))) AS row_hash
    FROM stripped
),
lines AS NOT MATERIALIZED (SELECT * FROM all_lines WHERE NOT is_resent),
newest_lines AS NOT MATERIALIZED (
    SELECT * FROM all_lines WHERE is_resent QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY ingest_month)
),
current_lines AS NOT MATERIALIZED (
    SELECT * FROM all_lines QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY ingest_month)
),
months AS (
    SELECT ingest_month,
           row_number() OVER (ORDER BY ingest_month DESC) - 1 AS months_back,
           ingest_month[:4]::INTEGER * 12 + ingest_month[5:]::INTEGER AS ordinal
    FROM (SELECT DISTINCT ingest_month FROM export_lines)
),
data_files AS (
    SELECT file_name, modified_at, sha256(content) AS checksum_sha256, octet_length(content) AS size_bytes,
           lower(regexp_extract(file_name, '\.([^.]*)$', 1)) AS extension
    FROM landing_files
    WHERE extension IN ('xlsx', 'csv', 'parquet')
)

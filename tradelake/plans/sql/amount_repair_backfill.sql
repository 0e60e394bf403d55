WITH fields AS (
    SELECT line_id, ingest_month,
           unnest(['valor_fob_usd', 'valor_fob_pesos', 'cantidad_unidades_fisicas']) AS field_name,
           unnest([valor_fob_usd, valor_fob_pesos, cantidad_unidades_fisicas]) AS raw_text,
           unnest([dollars, pesos, quantity]) AS old_value
    FROM lines
),
readings AS (
    SELECT *,
           if(regexp_full_match(raw_text, '[^,]*,\d\d?[\s\v]*'),
              replace(replace(raw_text, '.', ''), ',', '.'), replace(raw_text, ',', '')) AS bare,
           try_cast(regexp_extract(bare, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS DOUBLE) AS whole,
           list_sum(regexp_extract_all(bare, '[-+]?[0-9]*\.?[0-9]+')::DOUBLE[]) AS summed,
           CASE WHEN isfinite(whole) THEN whole WHEN isfinite(summed) THEN summed END AS new_value
    FROM fields
)
SELECT line_id, field_name, ingest_month, raw_text, old_value, new_value,
       fsum(new_value) FILTER (field_name = 'valor_fob_usd') OVER (PARTITION BY ingest_month) AS month_fob_usd
FROM readings
QUALIFY old_value IS DISTINCT FROM new_value

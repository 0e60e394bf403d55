WITH spellings AS (
    SELECT pais_destino_final, count(*) AS line_count, sum(fob) AS fob,
           regexp_replace(strip_accents(upper(pais_destino_final)), '[^\pL\pN]', '', 'g') AS letters
    FROM lines GROUP BY pais_destino_final
)
SELECT pais_destino_final, line_count, fob::DOUBLE AS total_fob,
       first_value(pais_destino_final) OVER (country ORDER BY line_count DESC, pais_destino_final) AS usual_spelling,
       (sum(fob) OVER country)::DOUBLE AS country_fob
FROM spellings
WINDOW country AS (PARTITION BY coalesce(nullif(letters, ''), pais_destino_final))

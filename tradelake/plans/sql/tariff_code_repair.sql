WITH codes AS (
    SELECT subpartida, hs2, replace(regexp_replace(trim(subpartida, ' '), '\.0$', ''), '.', '') AS digits,
           count(*) AS line_count, sum(fob)::DOUBLE AS total_fob
    FROM lines GROUP BY ALL
)
SELECT subpartida, CASE WHEN regexp_full_match(digits, '\d{9,10}') THEN lpad(digits, 10, '0') END AS repaired_code,
       hs2 AS stored_hs2, repaired_code[:2] AS repaired_hs2, coalesce(repaired_hs2 <> hs2, false) AS chapter_changed,
       line_count, total_fob
FROM codes

WITH quartiles AS (
    SELECT hs2, quantile_cont(fob, 0.25) AS q1, quantile_cont(fob, 0.75) AS q3 FROM lines GROUP BY ALL
)
SELECT line_id, hs2, dollars AS valor_fob_usd_num, q1::DOUBLE AS q1, q3::DOUBLE AS q3,
       CASE WHEN fob < q1 THEN 'low' ELSE 'high' END AS side
FROM lines JOIN quartiles USING (hs2)
WHERE fob NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)

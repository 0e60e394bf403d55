SELECT ingest_month, subpartida, coalesce(sum(fob), 0)::DOUBLE AS total_fob, fsum(token_sum) AS token_total
FROM lines
WHERE subpartida IS NOT NULL
GROUP BY ALL

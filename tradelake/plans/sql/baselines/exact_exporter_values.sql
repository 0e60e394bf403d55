SELECT ingest_month, nit_exportador, sum(dollars), sum(sum(dollars)) OVER (PARTITION BY ingest_month)
FROM lines
WHERE dollars > 0 AND nit_exportador <> ''
GROUP BY 1, 2

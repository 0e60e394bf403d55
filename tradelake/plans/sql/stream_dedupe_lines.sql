SELECT ingest_month, count(*) AS kept_count, sum(fob)::DOUBLE AS total_fob_usd
FROM (SELECT DISTINCT ingest_month, source, fob FROM lines)
GROUP BY ALL

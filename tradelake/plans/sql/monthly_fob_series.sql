SELECT ingest_month, ingest_month[:4]::INTEGER AS year, ingest_month[5:]::INTEGER AS month,
       sum(fob)::DOUBLE AS total_fob_usd
FROM lines
GROUP BY ALL

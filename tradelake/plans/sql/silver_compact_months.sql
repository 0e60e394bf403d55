SELECT ingest_month, ceil(count(*) / 1000000)::BIGINT AS file_count, count(*) AS line_count,
       sum(fob)::DOUBLE AS total_fob_usd
FROM lines
GROUP BY ALL

SELECT ingest_month, delivery_no, count(*) AS line_count, sum(fob)::DOUBLE AS total_fob_usd
FROM current_lines
GROUP BY ALL

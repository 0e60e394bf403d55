SELECT ingest_month, date_diff('month', declared, strptime(ingest_month, '%Y%m')::DATE)::INTEGER AS lag_months,
       count(*) AS line_count, sum(fob)::DOUBLE AS total_fob
FROM lines
GROUP BY ALL

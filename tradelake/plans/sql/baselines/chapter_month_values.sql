SELECT hs2, ingest_month, coalesce(sum(fob), 0)::DOUBLE AS total_fob FROM lines GROUP BY ALL

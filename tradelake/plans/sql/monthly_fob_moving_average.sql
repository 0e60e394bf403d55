WITH totals AS (SELECT ingest_month, ordinal, sum(fob) AS fob FROM lines JOIN months USING (ingest_month) GROUP BY ALL)
SELECT this.ingest_month, this.fob::DOUBLE AS total_fob_usd, count(other.fob)::INTEGER AS months_used,
       avg(other.fob)::DOUBLE AS moving_average
FROM totals this JOIN totals other ON other.ordinal BETWEEN this.ordinal - 2 AND this.ordinal
GROUP BY ALL

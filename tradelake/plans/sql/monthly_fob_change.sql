WITH totals AS (SELECT ingest_month, ordinal, sum(fob) AS fob FROM lines JOIN months USING (ingest_month) GROUP BY ALL)
SELECT this.ingest_month, this.fob::DOUBLE AS total_fob_usd, (this.fob - last_month.fob)::DOUBLE AS change_usd,
       change_usd / nullif(last_month.fob, 0)::DOUBLE AS change_ratio,
       (this.fob - last_year.fob)::DOUBLE / nullif(last_year.fob, 0)::DOUBLE AS year_change_ratio
FROM totals this
LEFT JOIN totals last_month ON last_month.ordinal = this.ordinal - 1
LEFT JOIN totals last_year ON last_year.ordinal = this.ordinal - 12

WITH totals AS (
    SELECT months_back, nit_exportador, coalesce(sum(fob), 0) AS fob FROM lines NATURAL JOIN months GROUP BY ALL
),
moves AS (
    SELECT coalesce(now.months_back, earlier.months_back - 1) AS months_back,
           coalesce(now.fob, 0) - coalesce(earlier.fob, 0) AS change,
           CASE WHEN earlier.fob IS NULL THEN 'entered' WHEN now.fob IS NULL THEN 'left'
                WHEN change > 0 THEN 'grown' WHEN change < 0 THEN 'shrunk' ELSE 'level' END AS movement
    FROM totals now FULL JOIN totals earlier
      ON earlier.months_back = now.months_back + 1 AND earlier.nit_exportador IS NOT DISTINCT FROM now.nit_exportador
)
SELECT ingest_month, movement, count(*) AS exporter_count, sum(change)::DOUBLE AS change_usd
FROM moves NATURAL JOIN months
WHERE months_back < (SELECT max(months_back) FROM months)
GROUP BY ALL

WITH periods AS (
    SELECT pais_destino_final, hs2,
           coalesce(sum(fob) FILTER (months_back >= 6), 0)::DOUBLE AS earlier_fob,
           coalesce(sum(fob) FILTER (months_back < 6), 0)::DOUBLE AS recent_fob
    FROM lines JOIN months USING (ingest_month)
    WHERE months_back < 12 AND fob > 0 AND subpartida IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       earlier_fob / nullif(sum(earlier_fob) OVER (PARTITION BY pais_destino_final), 0) AS earlier_share,
       recent_fob / nullif(sum(recent_fob) OVER (PARTITION BY pais_destino_final), 0) AS recent_share,
       recent_share - earlier_share AS share_change
FROM periods

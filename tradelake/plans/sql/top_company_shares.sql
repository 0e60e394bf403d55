WITH companies AS (
    SELECT ingest_month, coalesce(sum(fob), 0) AS fob
    FROM lines GROUP BY ingest_month, nit_exportador, razon_social_exportador
),
monthly AS (SELECT ingest_month, list(fob ORDER BY fob DESC) AS totals FROM companies GROUP BY ALL)
SELECT ingest_month, len(totals) AS company_count, list_sum(totals)::DOUBLE AS total_fob,
       list_sum(totals[:1])::DOUBLE / nullif(total_fob, 0) AS top1_share,
       list_sum(totals[:3])::DOUBLE / nullif(total_fob, 0) AS top3_share,
       list_sum(totals[:5])::DOUBLE / nullif(total_fob, 0) AS top5_share,
       list_sum(totals[:10])::DOUBLE / nullif(total_fob, 0) AS top10_share
FROM monthly

WITH sold AS (
    SELECT hs2, subpartida, ingest_month, ordinal, sum(dollars) / sum(quantity) AS p, sum(quantity) AS q
    FROM lines NATURAL JOIN months
    WHERE dollars > 0 AND quantity > 0
    GROUP BY ALL
)
SELECT now.hs2, now.ingest_month, count(*) AS product_count,
       sum(base.p * base.q) AS base_fob, sum(now.p * now.q) AS total_fob,
       sqrt(sum(now.p * base.q) / base_fob * total_fob / sum(base.p * now.q)) AS price_index,
       sqrt(sum(base.p * now.q) / base_fob * total_fob / sum(now.p * base.q)) AS volume_index
FROM sold now JOIN sold base ON base.subpartida = now.subpartida AND base.ordinal = now.ordinal - 12
GROUP BY now.hs2, now.ingest_month

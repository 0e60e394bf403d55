SELECT grouping(ingest_month, pais_destino_final, hs2)::INTEGER AS rolled_up, ingest_month, pais_destino_final, hs2,
       count(*) AS line_count, count(DISTINCT nullif(nit_exportador, '')) AS exporter_count,
       sum(fob)::DOUBLE AS total_fob
FROM lines
GROUP BY CUBE (ingest_month, pais_destino_final, hs2)
HAVING count(*) > 0

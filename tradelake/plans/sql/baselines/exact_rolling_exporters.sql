WITH dated AS (SELECT pais_destino_final, ingest_month, months_back, nit_exportador FROM lines NATURAL JOIN months)
SELECT ends.pais_destino_final, ends.ingest_month, count(*), count(DISTINCT nullif(nit_exportador, ''))
FROM (SELECT DISTINCT * EXCLUDE (nit_exportador) FROM dated) ends
JOIN dated ON dated.pais_destino_final IS NOT DISTINCT FROM ends.pais_destino_final
          AND dated.months_back - ends.months_back BETWEEN 0 AND 5
GROUP BY ALL

SELECT pais_destino_final, count(*) AS line_count, count(DISTINCT nullif(numero_formulario, '')) AS shipment_count,
       coalesce(sum(fob), 0)::DOUBLE AS total_fob, avg(fob)::DOUBLE AS mean_line_fob,
       total_fob / nullif(shipment_count, 0) AS fob_per_shipment
FROM lines JOIN months USING (ingest_month)
WHERE months_back < 6
GROUP BY pais_destino_final

SELECT line_id, ingest_month, months_back::INTEGER AS months_back, nit_exportador, pais_destino_final, subpartida,
       dollars AS valor_fob_usd_num
FROM lines JOIN months USING (ingest_month)
WHERE months_back < 6

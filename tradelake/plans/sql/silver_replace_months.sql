SELECT ingest_month, line_id, delivery_no, nit_exportador, pais_destino_final, subpartida, dollars AS valor_fob_usd_num
FROM current_lines

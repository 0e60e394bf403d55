SELECT line_id, ingest_month, dollars AS valor_fob_usd_num, pesos AS valor_fob_pesos_num,
       quantity AS cantidad_unidades_fisicas_num, declared AS fecha_declaracion_exportacion_parsed, row_hash
FROM lines

SELECT row_number() OVER (ORDER BY coalesce(sum(fob), 0) DESC, pais_destino_final) AS rank_no, pais_destino_final,
       coalesce(sum(fob), 0)::DOUBLE AS total_fob
FROM lines JOIN months USING (ingest_month)
WHERE months_back < 6
GROUP BY pais_destino_final
QUALIFY rank_no <= 15

SELECT ingest_month, numero_formulario, numero_serie,
       CASE WHEN bool_and(is_resent) THEN 'added' WHEN bool_or(is_resent) THEN 'changed'
            ELSE 'removed' END AS change_kind,
       count(*) FILTER (NOT is_resent) AS old_lines, count(*) FILTER (is_resent) AS new_lines,
       (sum(fob) FILTER (NOT is_resent))::DOUBLE AS old_fob, (sum(fob) FILTER (is_resent))::DOUBLE AS new_fob
FROM (FROM lines UNION ALL FROM newest_lines)
WHERE ingest_month IN (SELECT ingest_month FROM resent_lines)
GROUP BY ALL
HAVING list_sort(list(source) FILTER (is_resent)) IS DISTINCT FROM list_sort(list(source) FILTER (NOT is_resent))

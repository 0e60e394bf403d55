WITH entries AS (
    SELECT DISTINCT ON (is_resent, nit_exportador)
           is_resent, nit_exportador, razon_social_exportador AS name,
           CASE WHEN name IS NOT NULL THEN ingest_month END AS named_in
    FROM (FROM lines UNION ALL FROM newest_lines)
    ORDER BY is_resent, nit_exportador, named_in DESC NULLS LAST, name
)
SELECT nit_exportador,
       first(name ORDER BY named_in DESC NULLS LAST, is_resent DESC) AS razon_social_exportador,
       max(named_in) AS name_month,
       CASE WHEN bool_and(is_resent) THEN 'inserted'
            WHEN razon_social_exportador IS DISTINCT FROM first(name ORDER BY is_resent) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM entries
GROUP BY nit_exportador

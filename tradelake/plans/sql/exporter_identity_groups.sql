WITH RECURSIVE uses AS (
    SELECT nit_exportador,
           nullif(regexp_replace(trim(lower(razon_social_exportador), ' '), ' +', ' ', 'g'), '') AS name,
           count(*) AS line_count
    FROM export_lines WHERE trim(nit_exportador, ' ') <> '' GROUP BY ALL
),
reach (nit_exportador, other) AS (
    SELECT nit_exportador, nit_exportador FROM uses
    UNION
    SELECT reach.nit_exportador, sharer.nit_exportador
    FROM reach JOIN uses ON uses.nit_exportador = reach.other JOIN uses sharer USING (name)
),
members AS (SELECT nit_exportador, min(other) AS group_id FROM reach GROUP BY ALL)
SELECT nit_exportador, group_id, count(*) OVER (PARTITION BY group_id) AS id_count,
       (sum(sum(line_count)) OVER (PARTITION BY group_id))::BIGINT AS group_lines
FROM members JOIN uses USING (nit_exportador)
GROUP BY nit_exportador, group_id

SELECT line_id, sha256(coalesce(list_aggregate(source, 'string_agg', '||'), '')) AS joined_hash,
       row_hash AS safe_hash,
       count(DISTINCT source) OVER (PARTITION BY joined_hash) > 1 AS is_ambiguous
FROM lines

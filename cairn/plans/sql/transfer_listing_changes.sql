WITH earlier AS (
  SELECT lower(server) AS server, path, size_bytes, modified_ms FROM earlier_listing WHERE NOT is_dir
  QUALIFY row_number() OVER (PARTITION BY lower(server), path ORDER BY modified_ms DESC, size_bytes DESC) = 1
), later AS (
  SELECT lower(server) AS server, path, size_bytes, modified_ms FROM remote_files WHERE NOT is_dir
  QUALIFY row_number() OVER (PARTITION BY lower(server), path ORDER BY modified_ms DESC, size_bytes DESC) = 1
)
SELECT server, path,
       CASE WHEN e.modified_ms IS NULL THEN 'new' WHEN l.modified_ms IS NULL THEN 'gone' ELSE 'changed' END AS change,
       e.size_bytes AS old_size_bytes, e.modified_ms AS old_modified_ms, l.size_bytes, l.modified_ms
FROM earlier e FULL JOIN later l USING (server, path)
WHERE (e.size_bytes, e.modified_ms) IS DISTINCT FROM (l.size_bytes, l.modified_ms)

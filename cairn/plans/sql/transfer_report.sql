-- Per request: files listed, copied, failed, clashed, and bytes copied.
WITH mf AS (SELECT * FROM (
WITH r AS (SELECT request_id, dest_uri,
                  lower(regexp_extract(source_uri, '^[A-Za-z][A-Za-z0-9+.-]*://([^/]*)(/.*)?$', 1)) AS host,
                  regexp_extract(source_uri, '^[A-Za-z][A-Za-z0-9+.-]*://([^/]*)(/.*)?$', 2) AS p
           FROM transfer_requests),
q AS (SELECT request_id, host, dest_uri,
             CASE WHEN contains(regexp_extract(p, '([^/]*)$', 1), '*') THEN regexp_extract(p, '^(.*)/[^/]*$', 1)
                  ELSE regexp_replace(p, '/$', '') END AS dir,
             CASE WHEN contains(regexp_extract(p, '([^/]*)$', 1), '*') THEN regexp_extract(p, '([^/]*)$', 1) END AS glob
      FROM r),
f AS (SELECT server, path, is_dir, lower(server) AS host,
             regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir, regexp_extract(path, '([^/]*)$', 1) AS base
      FROM remote_files)
SELECT q.request_id, f.server, f.path AS source_path,
       regexp_replace(q.dest_uri, '/$', '') || '/' || f.base AS dest_path
FROM q JOIN f ON f.host = q.host AND f.dir = q.dir
WHERE (q.glob IS NULL OR f.base GLOB q.glob) AND NOT f.is_dir
)),
clash AS (SELECT dest_path FROM (SELECT DISTINCT dest_path, server, source_path FROM mf)
          GROUP BY dest_path HAVING count(*) >= 2),
c AS (SELECT server, path, content FROM remote_files WHERE NOT is_dir),
s AS (SELECT mf.request_id,
             CASE WHEN mf.dest_path IN (SELECT dest_path FROM clash) THEN 'clash'
                  WHEN c.content IS NULL THEN 'failed' ELSE 'copied' END AS status,
             octet_length(c.content) AS n
      FROM mf LEFT JOIN c ON c.server = mf.server AND c.path = mf.source_path)
SELECT r.request_id,
       CAST(count(s.status) AS BIGINT) AS files,
       CAST(count(*) FILTER (WHERE s.status = 'copied') AS BIGINT) AS copied,
       CAST(count(*) FILTER (WHERE s.status = 'failed') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE s.status = 'clash') AS BIGINT) AS clashed,
       CAST(coalesce(sum(s.n) FILTER (WHERE s.status = 'copied'), 0) AS BIGINT) AS bytes_copied
FROM transfer_requests r LEFT JOIN s ON s.request_id = r.request_id
GROUP BY r.request_id

-- Copy outcome per distinct manifest triple; failed copies are retried once more.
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
t AS (SELECT DISTINCT server, source_path, dest_path FROM mf),
clash AS (SELECT dest_path FROM (SELECT DISTINCT dest_path, server, source_path FROM mf)
          GROUP BY dest_path HAVING count(*) >= 2),
c AS (SELECT server, path, content FROM remote_files WHERE NOT is_dir)
SELECT t.server, t.source_path, t.dest_path,
       CASE WHEN t.dest_path IN (SELECT dest_path FROM clash) THEN 'clash'
            WHEN c.content IS NULL THEN 'failed' ELSE 'copied' END AS status,
       CAST(CASE WHEN t.dest_path IN (SELECT dest_path FROM clash) OR c.content IS NULL THEN 0
                 ELSE octet_length(c.content) END AS BIGINT) AS bytes,
       CAST(CASE WHEN t.dest_path NOT IN (SELECT dest_path FROM clash) AND c.content IS NULL THEN 2 ELSE 1 END AS INTEGER) AS attempts
FROM t LEFT JOIN c ON c.server = t.server AND c.path = t.source_path

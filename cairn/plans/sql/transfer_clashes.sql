-- Destinations that two or more distinct sources would overwrite.
WITH mf AS (
SELECT * FROM (WITH r AS (SELECT request_id, dest_uri,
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
)
)
SELECT dest_path, CAST(count(DISTINCT (server, source_path)) AS BIGINT) AS sources FROM mf GROUP BY dest_path HAVING count(DISTINCT (server, source_path)) >= 2

-- Remote entries matched by each request's directory or base-name pattern.
WITH r AS (SELECT request_id,
                  lower(regexp_extract(source_uri, '^[A-Za-z][A-Za-z0-9+.-]*://([^/]*)(/.*)?$', 1)) AS host,
                  regexp_extract(source_uri, '^[A-Za-z][A-Za-z0-9+.-]*://([^/]*)(/.*)?$', 2) AS p
           FROM transfer_requests),
q AS (SELECT request_id, host,
             CASE WHEN contains(regexp_extract(p, '([^/]*)$', 1), '*') THEN regexp_extract(p, '^(.*)/[^/]*$', 1)
                  ELSE regexp_replace(p, '/$', '') END AS dir,
             CASE WHEN contains(regexp_extract(p, '([^/]*)$', 1), '*') THEN regexp_extract(p, '([^/]*)$', 1) END AS glob
      FROM r),
f AS (SELECT server, path, is_dir, size_bytes, lower(server) AS host,
             regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir, regexp_extract(path, '([^/]*)$', 1) AS base
      FROM remote_files)
SELECT q.request_id, f.server, f.path, f.is_dir, f.size_bytes
FROM q JOIN f ON f.host = q.host AND f.dir = q.dir
WHERE q.glob IS NULL OR f.base GLOB q.glob

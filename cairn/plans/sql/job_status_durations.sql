WITH events AS (
  SELECT DISTINCT job_id, timestamp_ms AS event_ms, job_status AS status FROM job_messages
  WHERE job_id IS NOT NULL AND timestamp_ms IS NOT NULL AND job_status IS NOT NULL
), ordered AS (
  SELECT *, lead(event_ms) OVER w AS until, row_number() OVER w AS position,
         last_value(status) OVER (PARTITION BY job_id ORDER BY event_ms, status
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS final
  FROM events WINDOW w AS (PARTITION BY job_id ORDER BY event_ms, status)
), broken AS (
  SELECT job_id, coalesce(max(position) FILTER (status <> final), 0) AS position FROM ordered GROUP BY job_id
)
SELECT o.job_id, o.status, CAST(coalesce(sum(o.until - o.event_ms), 0) AS BIGINT) AS duration_ms,
       CASE WHEN o.status = any_value(o.final) THEN min(o.event_ms) FILTER (o.position > b.position) END AS open_since_ms
FROM ordered o JOIN broken b USING (job_id) GROUP BY o.job_id, o.status

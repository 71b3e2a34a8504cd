-- Per refresh run: requests, failures, cut-offs, landed rows and duration.
WITH landed AS (SELECT load_id, count(*) AS n FROM feed_bars GROUP BY load_id),
per_run AS (
    SELECT m.run_id, count(*) AS n_requests,
           count(*) FILTER (WHERE m.status IN ('error', 'rate_limited')) AS n_failed,
           count(*) FILTER (WHERE m.status = 'partial') AS n_partial,
           sum(coalesce(l.n, 0)) AS rows_landed
    FROM load_manifest m LEFT JOIN landed l ON m.load_id = l.load_id GROUP BY m.run_id
)
SELECT r.run_id, r.status, r.full_refresh,
       coalesce(p.n_requests, 0) AS n_requests, coalesce(p.n_failed, 0) AS n_failed,
       coalesce(p.n_partial, 0) AS n_partial, CAST(coalesce(p.rows_landed, 0) AS BIGINT) AS rows_landed,
       (epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1e6 AS duration_s
FROM refresh_runs r LEFT JOIN per_run p ON r.run_id = p.run_id

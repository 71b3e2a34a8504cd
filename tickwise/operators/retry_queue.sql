-- Active watchlist symbols whose latest attempt failed or was cut off.
WITH last AS (
    SELECT symbol, arg_max(load_id, (requested_at, load_id)) AS last_load_id,
           arg_max(status, (requested_at, load_id)) AS last_status, max(requested_at) AS last_requested_at
    FROM load_manifest GROUP BY symbol
)
SELECT t.symbol, l.last_load_id, l.last_status, l.last_requested_at
FROM tracked_symbols t JOIN last l ON t.symbol = l.symbol
WHERE t.removed_at IS NULL AND l.last_status IN ('error', 'rate_limited', 'partial')

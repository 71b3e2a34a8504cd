-- Classify each payload: invalid JSON, refusal, usable with dates, or empty.
WITH k AS (
    SELECT load_id, symbol, output_size, payload,
           json_valid(payload) AS valid,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN json_keys(payload) ELSE [] END AS keys
    FROM feed_payloads
), n AS (
    SELECT *, len(list_filter(keys, lambda x: regexp_full_match(x, '\d{4}-\d{2}-\d{2}'))) AS n_dates FROM k
)
SELECT load_id, symbol, output_size,
       CASE WHEN NOT valid THEN 'invalid'
            WHEN n_dates > 0 THEN 'ok'
            WHEN list_contains(keys, 'Error Message') OR list_contains(keys, 'Note') THEN 'refused'
            ELSE 'empty' END AS outcome,
       CAST(CASE WHEN valid THEN n_dates ELSE 0 END AS INTEGER) AS n_dates
FROM n

-- Stored keys held more than once.
SELECT symbol, date, count(*) AS n_rows, count(DISTINCT event) AS n_kinds,
       arg_min(event, (recorded_at, event)) AS first_event
FROM stored_events GROUP BY symbol, date HAVING count(*) > 1

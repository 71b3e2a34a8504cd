-- Downloads overtaken by a newer download of the same symbol that landed first.
WITH m AS (SELECT * FROM load_manifest WHERE fetched_at IS NOT NULL AND landed_at IS NOT NULL)
SELECT d.load_id, d.symbol, d.fetched_at, d.landed_at, count(*) AS n_overtaken
FROM m d JOIN m e ON d.symbol = e.symbol AND e.fetched_at > d.fetched_at AND e.landed_at < d.landed_at
GROUP BY d.load_id, d.symbol, d.fetched_at, d.landed_at

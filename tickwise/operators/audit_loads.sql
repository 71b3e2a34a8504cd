-- Per download: rows and distinct dates landed against the announced count.
WITH landed AS (
    SELECT load_id, count(*) AS rows_landed, count(DISTINCT date) AS distinct_dates,
           max(symbol) AS tagged
    FROM feed_bars GROUP BY load_id
)
SELECT coalesce(m.load_id, l.load_id) AS load_id,
       CASE WHEN m.load_id IS NOT NULL THEN m.symbol ELSE l.tagged END AS symbol,
       m.status, m.rows_reported,
       coalesce(l.rows_landed, 0) AS rows_landed, coalesce(l.distinct_dates, 0) AS distinct_dates,
       m.load_id IS NOT NULL AS logged
FROM load_manifest m FULL OUTER JOIN landed l ON m.load_id = l.load_id

-- uses: bars
-- Bars whose winning download was fetched during that day's session (UTC).
SELECT symbol, date, close, volume, fetched_at FROM bars
WHERE CAST(epoch_us(fetched_at) // 86400000000 AS INTEGER) = date_diff('day', DATE '1970-01-01', date)
  AND epoch_us(fetched_at) % 86400000000 >= 52200000000
  AND epoch_us(fetched_at) % 86400000000 < 75600000000

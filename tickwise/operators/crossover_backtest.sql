-- uses: bars, analytics, crosses
-- Compounded return of holding from each golden cross to the next death cross.
WITH c AS (
    SELECT x.symbol, x.date, x.event, b.adj_close
    FROM crosses x LEFT JOIN bars b ON b.symbol = x.symbol AND b.date = x.date
), g AS (
    SELECT g.symbol, g.date, g.adj_close AS entry,
           (SELECT min(d.date) FROM c d
            WHERE d.symbol = g.symbol AND d.event = 'death_cross' AND d.date > g.date) AS exit_date
    FROM c g WHERE g.event = 'golden_cross'
), t AS (
    SELECT g.symbol, g.date, g.entry, g.exit_date IS NULL AS is_open,
           CASE WHEN g.exit_date IS NULL
                THEN (SELECT arg_max(b.adj_close, b.date) FROM bars b
                      WHERE b.symbol = g.symbol AND b.adj_close IS NOT NULL)
                ELSE (SELECT d.adj_close FROM c d WHERE d.symbol = g.symbol AND d.date = g.exit_date) END AS exit_px
    FROM g
), k AS (
    SELECT *, entry IS NOT NULL AND entry <> 0 AND exit_px IS NOT NULL AS kept FROM t
)
SELECT symbol, count(*) FILTER (WHERE kept) AS n_trades,
       CASE WHEN count(*) FILTER (WHERE kept) > 0 THEN product(exit_px / entry) FILTER (WHERE kept) - 1 END AS total_return,
       arg_max(is_open, date) FILTER (WHERE kept) AS open_trade
FROM k GROUP BY symbol

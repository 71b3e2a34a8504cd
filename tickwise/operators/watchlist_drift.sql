-- uses: bars
-- Symbols on exactly one side of bars versus the active watchlist.
WITH b AS (SELECT DISTINCT symbol FROM bars),
     t AS (SELECT DISTINCT symbol FROM tracked_symbols WHERE removed_at IS NULL)
SELECT symbol, 'untracked' AS side FROM b WHERE symbol NOT IN (SELECT symbol FROM t)
UNION ALL
SELECT symbol, 'no_bars' AS side FROM t WHERE symbol NOT IN (SELECT symbol FROM b)

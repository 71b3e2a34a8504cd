-- Bar rows decoded from every usable payload with a symbol.
WITH p AS (
    SELECT load_id, symbol, fetched_at, payload FROM feed_payloads
    WHERE symbol IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), k AS (
    SELECT load_id, symbol, fetched_at, payload, unnest(json_keys(payload)) AS day FROM p
), d AS (
    SELECT *, json_extract(payload, '$."' || day || '"') AS v FROM k
    WHERE regexp_full_match(day, '\d{4}-\d{2}-\d{2}')
)
SELECT CAST(day AS DATE) AS date, symbol,
       TRY_CAST(json_extract_string(v, '$."3. low"') AS DOUBLE) AS low,
       TRY_CAST(json_extract_string(v, '$."1. open"') AS DOUBLE) AS open,
       TRY_CAST(json_extract_string(v, '$."2. high"') AS DOUBLE) AS high,
       TRY_CAST(json_extract_string(v, '$."4. close"') AS DOUBLE) AS close,
       TRY_CAST(json_extract_string(v, '$."6. volume"') AS DOUBLE) AS volume,
       TRY_CAST(json_extract_string(v, '$."5. adjusted close"') AS DOUBLE) AS adj_close,
       TRY_CAST(json_extract_string(v, '$."8. split coefficient"') AS DOUBLE) AS split_coefficient,
       TRY_CAST(json_extract_string(v, '$."7. dividend amount"') AS DOUBLE) AS dividend_amount,
       load_id, fetched_at
FROM d

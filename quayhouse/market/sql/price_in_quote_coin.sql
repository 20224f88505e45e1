WITH priced AS (
    SELECT DISTINCT *
    FROM crypto_ticks
    WHERE id IS NOT NULL AND last_updated IS NOT NULL AND price > 0
),
quotes AS (
    SELECT * FROM priced
    QUALIFY seq = max(seq) OVER (PARTITION BY id, last_updated)
),
matched AS (
    SELECT
        priced.*,
        coins.quote_id,
        CASE WHEN priced.last_updated <= quotes.last_updated + INTERVAL 1 HOUR THEN quotes END
            AS quote
    FROM priced
    LEFT JOIN coins ON coins.id = priced.id
    ASOF LEFT JOIN quotes
        ON quotes.id = coins.quote_id AND quotes.last_updated <= priced.last_updated
)
SELECT
    seq, id, price, quote_id,
    quote.seq AS quote_seq,
    CAST(price AS DOUBLE) / quote.price AS quoted_price
FROM matched

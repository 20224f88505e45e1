SELECT * FROM crypto_ticks ORDER BY seq LIMIT 10

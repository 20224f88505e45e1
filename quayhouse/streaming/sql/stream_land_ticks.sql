SELECT DISTINCT * FROM crypto_ticks

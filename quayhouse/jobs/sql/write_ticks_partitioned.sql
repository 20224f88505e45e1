SELECT *, CAST(timezone('UTC', last_updated) AS DATE) AS tick_day FROM crypto_ticks

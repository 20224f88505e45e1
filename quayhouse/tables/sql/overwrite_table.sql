SELECT id, last_updated, price, volume, venue_id FROM crypto_ticks

SELECT DISTINCT update_id, post_id, seq, CAST(epoch_us(queued_at) - epoch_us(sent_at) AS BIGINT) AS lag_us
FROM vector_updates WHERE epoch_us(queued_at) - epoch_us(sent_at) > 3600000000

-- uses: feed_fields
SELECT msg_id, lon, lat, polarity, sentiment, is_marker FROM feed_fields

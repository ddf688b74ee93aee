SELECT DISTINCT * EXCLUDE (received_at) FROM {feed_messages}

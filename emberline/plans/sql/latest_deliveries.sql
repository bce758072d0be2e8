SELECT * FROM detection_feed
QUALIFY row_number() OVER (PARTITION BY detection_id ORDER BY received_at DESC, delivery_id DESC) = 1

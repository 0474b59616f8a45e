SELECT DISTINCT * FROM payment_feed

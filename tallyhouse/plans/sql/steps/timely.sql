-- The clean rows that a stream still accepts.
SELECT * FROM $clean WHERE received_at <= ts + INTERVAL 48 HOUR

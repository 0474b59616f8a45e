SELECT seq, status, parsed FROM $checked($feed_once)

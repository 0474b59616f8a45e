SELECT seq, parsed, amount FROM $accepted($feed_once) WHERE kind = 'withdraw'

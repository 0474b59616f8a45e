SELECT seq, client, tx, kind, amount FROM $clean WHERE amount > 0

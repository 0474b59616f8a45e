SELECT * EXCLUDE (kind) FROM $effects WHERE kind = 'chargeback'

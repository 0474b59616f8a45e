SELECT * FROM $journal WHERE outcome = 'applied'

SELECT * FROM $cases($journal)

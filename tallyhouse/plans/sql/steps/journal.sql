SELECT * FROM $replayed($held($clean))

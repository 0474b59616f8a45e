SELECT * FROM $replayed($held($accepted($respelt_feed)))

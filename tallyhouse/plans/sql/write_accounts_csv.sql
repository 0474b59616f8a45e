SELECT client, concat_ws(',', client, available, held, total, locked) AS line FROM $closing($journal)

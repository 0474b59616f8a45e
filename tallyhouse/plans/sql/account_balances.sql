SELECT client, available, held, total, locked FROM $closing($journal)

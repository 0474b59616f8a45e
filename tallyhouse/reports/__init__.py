"""Reports on transactions, journals and exports, implemented as DataFrame transformations."""

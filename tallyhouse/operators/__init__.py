"""DataFrame transformations that implement the ledger and its building blocks."""

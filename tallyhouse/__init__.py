"""A payments ledger on Spark that turns transaction logs into balances, journals, reports and alerts."""

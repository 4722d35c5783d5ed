"""Sales, tax and basket reports on the ledger."""

"""Models trained on ledger and catalogue data."""

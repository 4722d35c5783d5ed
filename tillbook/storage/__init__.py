"""Writers for the ledger, the outbox and intermediate tables."""

"""Reconciliation checks across the ledger, feeds and receipts."""

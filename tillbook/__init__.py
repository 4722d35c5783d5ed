"""A multi-tenant sales ledger built on Spark from feeds of electronic consumer receipts."""

__version__ = "0.1.0"

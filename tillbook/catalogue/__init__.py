"""Data quality checks, price analysis and entity resolution for tenant product catalogues."""

"""Load pipeline steps and general-purpose algorithms used by the analyses."""

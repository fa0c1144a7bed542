"""The company ledger, which tracks fake ad counts per company and determines which companies are blocked."""

"""Data quality checks for an extract and audits of how its issues affect the reports."""

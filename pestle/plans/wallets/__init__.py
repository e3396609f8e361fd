"""Reports on wallet balances and postings."""

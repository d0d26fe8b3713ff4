"""Analytics that supplement the report: branches, uploads, payments, contact patterns and households."""

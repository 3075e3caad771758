"""Domain transforms of the lake: filings, prices, the panel and analytics."""

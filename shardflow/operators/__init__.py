"""DataFrame-to-DataFrame operators over records, receipts, listings and state."""

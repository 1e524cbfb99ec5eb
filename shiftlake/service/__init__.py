"""Search, pagination, summaries and edits, for a single request or a batch of requests."""

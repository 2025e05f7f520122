"""Table sources, the stored alert table and stream sources."""

"""DataFrame-to-DataFrame operators: signals, records, alert queries, analytics."""

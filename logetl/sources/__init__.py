"""Log-group source, daily dataset and keyed-table sinks, and the warehouse archive."""

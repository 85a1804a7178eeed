"""DataFrame-to-DataFrame operators: cleaning, series windows, metrics and keyed upserts."""

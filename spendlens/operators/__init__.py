"""DataFrame-to-DataFrame operators: cleaning, keys, refunds, reports, ranges."""

"""DataFrame operators: cleaning, keyed dedup, star schema, filters and reports."""

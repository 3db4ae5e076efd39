"""Column expressions: exact decimal money (`money`), place classification
(`places`), seeded partition-independent random draws (`draws`), and the text
helpers used by the DuckDB reference SQL (`sqltext`)."""

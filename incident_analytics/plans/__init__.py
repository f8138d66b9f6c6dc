"""Jobs over the stop tables: each reads a folder of tables and returns its result table."""

"""Column expressions: text clean-up, typed readers, and p-value helpers."""

"""Column expressions and small per-row codecs."""

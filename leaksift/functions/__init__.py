"""Per-row expressions. :mod:`leaksift.functions.columns` wraps the SQL builders for the DataFrame API."""

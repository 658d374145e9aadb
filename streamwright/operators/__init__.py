"""DataFrame operators. Each takes and returns DataFrames and works on tables and streams."""

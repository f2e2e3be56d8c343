"""Jobs over a lake folder: each takes (spark, root) and returns a DataFrame; DuckDB statements state the same results."""

"""General DataFrame operators; they take column names, not marketplace layouts."""

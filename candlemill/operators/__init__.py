"""General-purpose DataFrame operators that handle data skew while keeping results exact."""

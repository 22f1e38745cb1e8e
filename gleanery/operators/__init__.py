"""Domain-agnostic table operators that take and return DataFrames."""

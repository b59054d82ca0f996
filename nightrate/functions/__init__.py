"""Column expressions that use only built-in functions and work on both batch and streaming DataFrames."""

"""DataFrame operators: schema handling, profiling, keys, set operations and quantiles."""

"""Operators on file listings: profiling and trimming (with the Arrow UDFs
that parse PDF bytes), settings checks, skew-safe joins and input spreading."""

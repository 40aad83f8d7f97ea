"""DataFrame operators: cleaning (silver), marts (gold), serving views and
the analyses built on them. Each takes and returns DataFrames."""

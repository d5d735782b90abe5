"""DataFrame-to-DataFrame steps. Each function takes and returns DataFrames."""

"""Functions from DataFrames to DataFrames. Each works on all tickers at once and writes no output."""

"""Jobs over the experiment log, each a function from DataFrames to DataFrames."""

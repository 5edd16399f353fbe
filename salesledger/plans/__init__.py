"""Jobs: each reads the source tables of a data folder and returns its result as a DataFrame."""

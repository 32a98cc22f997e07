"""Report, load and check plans built from DataFrames."""

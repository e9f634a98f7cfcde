"""Analyses of the stored tables and logs. They take DataFrames and return DataFrames."""

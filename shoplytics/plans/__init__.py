"""Whole jobs: read the stored tables from a data folder, run the operators with
the report's parameters and return the result DataFrame."""

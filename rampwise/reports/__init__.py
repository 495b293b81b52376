"""Analyses of flights, features and scores. Each takes DataFrames and returns one without writing a report."""

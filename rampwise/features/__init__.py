"""Flight feature engineering.

Most features use two functions: one aggregates all flights into a small lookup table of statistics,
and a ``with_...`` function joins it back to the flights without dropping or duplicating rows.
"""

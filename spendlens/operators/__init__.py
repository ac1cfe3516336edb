"""Analysis operators that take DataFrames and thresholds and return a DataFrame.

Inputs must match the declared schemas and have unique primary keys. Unless documented otherwise,
rows that reference a missing vendor or cost center are dropped from reports on that dimension.
"""

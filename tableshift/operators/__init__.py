"""Generic DataFrame operators that are not tied to a specific table.

All operators assume the data may be skewed, with a single key holding a large share of the rows.
"""

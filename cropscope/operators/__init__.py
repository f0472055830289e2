"""DataFrame -> DataFrame building blocks.

Each operator takes and returns DataFrames and adds to the logical plan only;
nothing is collected unless an operator says so (dictionaries and scalar
counts, never rows).
"""

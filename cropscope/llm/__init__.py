"""Text and vector operators for preparing language-model training data.

Each module holds one operator over Spark DataFrames; ``queries`` applies them to
a table folder.  Nothing outside this subpackage imports it.
"""

"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Those named ``with_...`` work row by row and add columns,
replacing any of the same name; the others return a separate result DataFrame. ``queries`` applies
each operator to a data directory. Nothing else in the library depends on this package.
"""

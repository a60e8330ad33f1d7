"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this subpackage. Its operators select only the columns they
need, so extra input columns cannot collide with their output columns.
"""

"""Feature preprocessing for models.

Numeric transforms fit per-column statistics and return them as SQL expressions. The same fitted
state can then be applied to training and scoring data with ``derive_columns`` and saved as JSON.
"""

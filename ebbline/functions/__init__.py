"""Scalar and aggregate expression helpers used in feature definitions."""

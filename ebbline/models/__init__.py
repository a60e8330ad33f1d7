"""Churn models and validation for model selection."""

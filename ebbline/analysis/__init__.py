"""Profiling, statistics and behavioural analysis of event logs and feature tables."""

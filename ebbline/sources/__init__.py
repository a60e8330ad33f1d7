"""Readers for logs, feeds and feature files, and writers for job outputs."""

"""Pipelines that chain several jobs, from CSV extracts to stored reports."""

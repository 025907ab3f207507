"""Ingestion into the staging layer: CSV extract directories, landed records and test samples."""

"""Star schema builds, publishing, incremental updates and storage layout."""

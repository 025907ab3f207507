"""Data quality checks on the warehouse, and audits that diagnose or predict their failures."""

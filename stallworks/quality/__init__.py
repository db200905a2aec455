"""Data quality checks that gate a pipeline run, and audits that diagnose source data issues."""

"""Pipelines over whole databases (masking, purging, loading, seeding) and the reports."""

"""Ingestion of the raw topic into typed tables, a quarantine and an archive."""

"""Readers for stored tables and for live message streams."""

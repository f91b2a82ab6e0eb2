"""Windowed power aggregations over typed meter readings, and related diagnostic reports."""

"""Household and fleet-wide electrical load, and meter health."""

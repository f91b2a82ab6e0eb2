"""Streaming jobs.

Each job has reusable logic that works on any stream, and an entry point that takes a session and
the input table folder. The entry point replays a stored table through that logic, stopping and
resuming midway, and returns the written output.
"""

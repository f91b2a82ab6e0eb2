"""Column expressions for time, units, topics and JSON. All of them run inside the JVM."""

"""Column expressions for times, numbers and JSON text; all run inside the JVM."""

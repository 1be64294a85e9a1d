"""Column expressions for times, amounts and vectors, all evaluated inside the JVM."""

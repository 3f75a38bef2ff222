"""Column expressions that run in the JVM and are safe under ANSI mode."""

"""Column expressions for timestamps, monetary amounts and loan book codes. All run in the JVM."""

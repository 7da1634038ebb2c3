"""Column expressions for amounts, periods, codes, file names and URLs. All of them run in the JVM."""

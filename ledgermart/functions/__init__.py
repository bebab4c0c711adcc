"""Column expressions for text, raw value parsing, JSON, money and keys. All of them run natively in the JVM."""

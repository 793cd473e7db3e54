"""Native column expressions that run in the JVM, shared by batch and streaming jobs."""

"""Column expressions. All of them use only built-in Spark functions and run in the JVM."""

"""Column expressions. All of them run inside the JVM; none triggers a Spark job."""

"""Column expressions shared by the operators (all JVM-side built-ins,
except the Unicode key normaliser, which Spark has no built-in for)."""

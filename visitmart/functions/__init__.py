"""Column expressions. All use only built-in functions, so they run entirely in the JVM."""

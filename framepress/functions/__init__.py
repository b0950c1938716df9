"""Column expressions shared by the table jobs (JVM-side unless noted)."""

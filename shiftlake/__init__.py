"""A workforce attendance warehouse on Apache Spark that builds validated tables and reports from
CSV files."""

"""A retail-banking data warehouse on PySpark: raw archive, staging, star schema and reports."""

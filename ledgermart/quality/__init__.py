"""Data quality checks for the source feeds and downstream layers."""

"""Reusable DataFrame operators. Column names are passed as parameters, so the operators work on any table."""

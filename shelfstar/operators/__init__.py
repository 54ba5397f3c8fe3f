"""Operators: DataFrame-to-DataFrame steps of the loads, checks and reports."""

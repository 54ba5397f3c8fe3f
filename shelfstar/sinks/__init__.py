"""Sinks: the warehouse table store, partitioned appends and JDBC."""

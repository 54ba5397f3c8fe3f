"""Column-level functions: value parsing, header names, JSON access, comparisons."""

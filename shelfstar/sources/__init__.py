"""Sources: parsers for fetched CSV and JSON bodies and connectors that fetch them."""

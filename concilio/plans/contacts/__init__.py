"""Load a contacts table from CSV files with constraint validation."""

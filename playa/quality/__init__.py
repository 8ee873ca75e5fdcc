"""Data quality checks for missing, duplicate, late, misspelt or revised data in the raw feeds and silver tables."""

"""Reading and writing tables, CSV files, models and reports."""

"""I/O for landing folders, CSV files, tables and the data portal."""

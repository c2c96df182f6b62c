"""I/O for the shop's input tables, CSV files, stored tables and scratch space."""

"""Storage I/O for input tables, batch files, API pages and the warehouse."""

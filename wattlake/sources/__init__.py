"""Sources: stored tables, CSV text held in tables, CSV files and score folders."""

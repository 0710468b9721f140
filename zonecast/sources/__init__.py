"""I/O for input directories, CSV files, matrices, settings files and persisted state."""

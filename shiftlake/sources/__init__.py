"""Data sources and sinks: the drop folder, raw table directories and the warehouse."""

"""I/O for source extracts, warehouse tables, load watermarks and scratch space."""

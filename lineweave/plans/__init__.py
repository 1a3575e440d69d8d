"""End-to-end jobs, one module per file family."""

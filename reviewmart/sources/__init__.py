"""I/O for CSV exports, persisted tables and scratch storage."""

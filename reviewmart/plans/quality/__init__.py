"""Data quality reports on what a load rejects, drops or skips, and why."""

"""Sources and sinks for tables and files."""

"""Sources and sinks: managed tables, inbox files, export files."""

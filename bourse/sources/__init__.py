"""Sources and sinks: landed tables, raw payload files and stored tables."""

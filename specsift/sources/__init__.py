"""Data sources and sinks: tables, folders, topics and archives."""

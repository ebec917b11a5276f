"""Data sources and sinks: tables, feed files, topics, state stores and receivers."""

"""Data sources and sinks: schemas, line formats and crash-safe outputs."""

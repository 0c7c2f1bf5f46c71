"""Data sources and sinks: schemas, readers and the warehouse directory."""

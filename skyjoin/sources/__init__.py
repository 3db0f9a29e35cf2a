"""Table schemas, file configurations, raw delivery files and dataset sinks."""

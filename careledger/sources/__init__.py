"""Data I/O: explicit schemas, CSV extracts and atomic writes."""

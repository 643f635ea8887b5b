"""Data I/O: declared schemas, delimited text, stored API responses and output directories."""

"""Readmission reports. Each is a DataFrame transformation; ``queries`` binds them to a data directory."""

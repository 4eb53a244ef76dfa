"""Readers for encounter extracts, code lists, the message feed and the tables in a data directory."""

"""Declarative data tests, and diagnostic reports on the rows and values that fail them."""

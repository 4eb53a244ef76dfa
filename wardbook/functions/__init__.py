"""Row-level expressions for ages, diagnosis codes, drugs, timestamps and exact rates."""

"""Readmission models: adjusted effects, risk-standardized hospital rates, predictions and explanations."""

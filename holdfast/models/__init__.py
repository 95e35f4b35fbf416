"""Fitting, saving, comparing and explaining churn models."""

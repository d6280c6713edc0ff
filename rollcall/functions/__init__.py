"""Scalar column expressions: text cleaning and date arithmetic."""

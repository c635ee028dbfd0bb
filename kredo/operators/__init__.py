"""Operators: DataFrame-to-DataFrame building blocks and fitted estimators."""

"""Regression model training, scoring and cross-validation on Spark."""

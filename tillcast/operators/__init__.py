"""Reusable DataFrame operators: joins, cleaning, encoding, folds and statistics."""

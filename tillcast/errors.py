"""Exceptions raised for invalid input."""


class SchemaError(ValueError):
    """An input is missing a declared column, or the column has the wrong type."""


class NoTrainingRows(ValueError):
    """A model cannot be fitted because the training set is empty."""

    def __init__(self, message: str = "There are no rows to fit on"):
        super().__init__(message)


class ConsumedInputChanged(ValueError):
    """Rows that a stream has already processed are no longer in its input."""

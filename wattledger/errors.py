"""Exceptions for job failures caused by bad input rather than bugs."""


class InputError(ValueError):
    """Raised when a required input is missing or incomplete."""


class DataQualityError(ValueError):
    """Raised when the data violates a constraint that the job's result depends on."""

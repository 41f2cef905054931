"""Exceptions raised for missing or invalid job input."""


class InputError(ValueError):
    """A job input or parameter is missing or invalid."""


class MissingInputError(InputError):
    """A table, export or saved model does not exist."""


class MissingColumnError(InputError):
    """A table is missing a required column."""


class MalformedRecordError(InputError):
    """A CSV file has records that cannot be parsed against its header."""


class UnusableModelError(InputError):
    """A model cannot be trained from the given rows, or cannot be applied."""

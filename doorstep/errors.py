"""Exceptions for invalid job arguments. The CLI reports them without a traceback."""


class UsageError(Exception):
    """A job was given an invalid argument."""


class InputError(UsageError):
    """An input is missing or is not the expected kind of table."""


class MissingTableError(InputError):
    """The requested table does not exist in the catalog."""


class OutputError(UsageError):
    """Writing to a path would overwrite data that is not a previous output."""

"""Exceptions that callers can handle."""


class InputError(Exception):
    """A job cannot start because its input is missing or invalid. Nothing has been written."""


class MissingLedgerError(InputError):
    """The ledger does not exist, so every posting would be incorrectly reported as new."""


class MissingInputError(InputError):
    """A named file or batch does not exist, or there is none to pick as the latest."""


class InvalidFileError(InputError):
    """A file cannot be parsed or is missing a required column."""


class ConcurrentWriteError(Exception):
    """Another job is writing to the same store or data folder, or may have acquired its lease."""

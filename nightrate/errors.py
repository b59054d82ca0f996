"""Exceptions raised for invalid job input, as opposed to internal failures."""


class InputError(ValueError):
    """The data or model passed to a job is invalid."""


class MissingColumnsError(InputError):
    """A table is missing required columns."""


class MalformedFileError(InputError):
    """A listing file or one of its records cannot be parsed unambiguously."""


class UnreadablePriceError(InputError):
    """A price could not be parsed as a number during strict cleaning."""


class ModelNotFoundError(InputError):
    """No saved model was found in the directory."""


class TooLargeError(InputError):
    """A table that must be small, such as a model, exceeds its size limit."""

"""User-facing exceptions."""


class InputError(ValueError):
    """An input table or file is missing, malformed or inconsistent with another."""


class SettingsError(ValueError):
    """A parameter is out of range or refers to something that does not exist."""


class NotPublishedError(LookupError):
    """The requested output has not been published by any run."""

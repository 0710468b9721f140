"""Exceptions for errors that the caller can fix."""


class ZonecastError(ValueError):
    """Base class for all zonecast exceptions."""


class SettingsError(ZonecastError):
    """A setting is missing, unknown or out of range."""


class SpecificationError(ZonecastError):
    """A model specification is incomplete or incompatible with the table being scored."""


class InputError(ZonecastError):
    """An input is missing, lacks required columns or is malformed."""


class NoTrainingRows(InputError):
    """No valid household rows are available to train the model."""


class ConvergenceError(ZonecastError):
    """Model fitting or clustering did not converge within the iteration limit."""

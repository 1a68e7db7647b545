"""Errors that callers are expected to handle."""


class FlightloomError(Exception):
    """Base class for all flightloom errors."""


class NoDataFilesError(FlightloomError):
    """The feed, or the requested day of it, has no data file."""


class MalformedFileError(FlightloomError):
    """A required input file is not valid CSV."""


class PartialDayError(FlightloomError, ValueError):
    """An interval that must cover whole UTC days does not."""


class MissingCheckpointDirError(FlightloomError):
    """The job runs on a cluster that names no shared folder in ``spark.checkpoint.dir``."""


class NoTrainingDataError(FlightloomError):
    """No rows are available for training."""

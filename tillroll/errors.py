"""Exceptions raised for missing or invalid job inputs."""


class JobError(Exception):
    """Base class for errors that prevent a job from running. The message describes what to fix."""


class MissingInputError(JobError):
    """An input path, table or saved model does not exist or was not fully written."""


class SchemaError(JobError):
    """A required input column is missing or has the wrong data type."""


class NotEnoughDataError(JobError):
    """The input contains no usable training rows."""

"""Exceptions for expected job failures, as opposed to crashes."""


class CandlemillError(Exception):
    """Base class of all errors raised by this library."""


class EmptyInputError(CandlemillError):
    """A job found no input and left its outputs unchanged."""


class DateParseError(CandlemillError):
    """A strict load encountered an unparseable date."""


class LoadStoppedError(CandlemillError):
    """A load was cancelled before completion; data already committed is retained."""


class ConcurrentWriteError(CandlemillError):
    """Another writer changed a table while this one was preparing its commit."""


class ModelBuildError(CandlemillError):
    """At least one model failed to build. ``statuses`` maps each model to its build status."""

    def __init__(self, statuses: dict[str, str]):
        failed = [name for name, status in statuses.items() if status == "failed"]
        super().__init__(f"these models failed: {', '.join(failed)}")
        self.statuses = statuses


class MissingModelError(CandlemillError):
    """A report needs a model that has not been built."""


class PrimaryKeyError(CandlemillError):
    """The price table contains a null or duplicate (date, ticker) key."""


class DataTestError(CandlemillError):
    """At least one data test failed."""

"""Exceptions for job failures that require operator action."""


class RequestLakeError(Exception):
    """Base class for errors raised explicitly by this package."""


class NoDataError(RequestLakeError):
    """Raised when a job requires data but its input is empty."""


class NoModelError(RequestLakeError):
    """Raised when scoring is requested for a model that has not been saved."""


class PortalError(RequestLakeError):
    """Raised when a required page cannot be fetched from the portal."""


class ConcurrentWriteError(RequestLakeError):
    """Raised when another writer has already committed to the same location."""


class MissingScratchDirError(RequestLakeError):
    """Raised when the cluster has no shared scratch directory configured for intermediate results."""

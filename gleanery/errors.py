"""Exceptions raised by Gleanery jobs."""


class GleaneryError(Exception):
    """Base class for all Gleanery exceptions."""


class MissingTableError(GleaneryError):
    """A required table does not exist in the store."""


class ConcurrentWriteError(GleaneryError):
    """Another job wrote to the same location concurrently; nothing was committed."""


class DataQualityError(GleaneryError):
    """A job in strict mode found a row that would otherwise have been quarantined."""


class IncompleteSyncError(GleaneryError):
    """The raw tables are only partially synced, so typed tables must not be built from them."""

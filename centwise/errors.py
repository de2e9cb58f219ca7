"""Custom exceptions raised by the library."""


class CentwiseError(Exception):
    """Base class for all centwise exceptions."""


class DataQualityError(CentwiseError):
    """A data quality check failed, such as key uniqueness or a control total."""


class SchemaMismatchError(CentwiseError):
    """An input column is missing or has an incompatible type."""


class OutputExistsError(CentwiseError):
    """A write was rejected because the output path already exists."""


class TableNotReadyError(CentwiseError):
    """A table was read before any write to it had completed."""


class ConcurrentWriteError(CentwiseError):
    """A single-writer table was modified by a concurrent writer."""


class FormatUnavailableError(CentwiseError):
    """The connector for the requested table format is not on Spark's classpath."""


class StorageError(CentwiseError):
    """Shared storage is not configured, or a storage operation failed."""

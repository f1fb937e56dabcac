"""Exceptions that abort a job. A job that raises one of them publishes nothing."""


class JobError(Exception):
    """Base class for all errors that this library raises intentionally."""


class MissingSettingError(JobError):
    """A required argument or Spark setting is missing or empty."""


class MissingInputError(JobError):
    """A folder or table that the job reads does not exist."""


class DataValidationError(JobError):
    """The data violates a constraint that the job depends on."""


class UnsafeTargetError(JobError):
    """Rows that the job must remove would remain readable in its target."""


class ConcurrentPublishError(JobError):
    """Another run published to the same store first."""


def require_settings(**settings: object) -> None:
    """Raise ``MissingSettingError`` listing every argument that is ``None`` or blank."""
    missing = [
        name
        for name, value in settings.items()
        if value is None or not str(value).strip()
    ]
    if missing:
        raise MissingSettingError(f"missing: {', '.join(missing)}")

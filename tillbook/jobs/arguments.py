"""Argument validation that lets jobs fail fast, before any side effects."""

from datetime import date


def require_arguments(**arguments: object) -> None:
    """Raise ``ValueError`` naming every argument that is unset or empty."""
    missing = [name for name, value in arguments.items() if not value]
    if missing:
        raise ValueError(f"required but not set: {', '.join(missing)}")


def as_date(day: date | str) -> date:
    """Parse a ``yyyy-MM-dd`` string as a date, or return a date unchanged."""
    return date.fromisoformat(day) if isinstance(day, str) else day

"""JSON text columns: validity tests and typed parsing, all inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_complete_json(c: Column | str) -> Column:
    """True when the text parses completely as JSON (truncated or null text is false)."""
    return F.coalesce(F.try_parse_json(_col(c)).isNotNull(), F.lit(False))


def is_json_object(c: Column | str) -> Column:
    """True when the text is one complete JSON object."""
    c = _col(c)
    return is_complete_json(c) & F.coalesce(F.ltrim(c).startswith("{"), F.lit(False))


def json_field_text(c: Column | str, field: str) -> Column:
    """Text of a top-level field, null when the text is null, not valid JSON or lacks it."""
    c = _col(c)
    return F.when(is_complete_json(c), F.get_json_object(c, f"$.{field}"))

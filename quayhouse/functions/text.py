"""Text normalization, and quoting for generated SQL."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim


def ascii_label(text: Column | str) -> Column:
    """Trim spaces from ``text`` and lowercase ASCII letters, leaving other characters unchanged."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def identifier(name: str) -> str:
    """Quote ``name`` as a single Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(value: str | None) -> str:
    """Format ``value`` as a Spark SQL string literal, or NULL if it is None."""
    if value is None:
        return "NULL"
    # Escape dollar signs because Spark substitutes ${...} before it parses a statement.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"

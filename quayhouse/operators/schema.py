"""Schema evolution: match columns by name, allow new columns and reject type changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from quayhouse.functions.text import identifier


class SchemaConflictError(ValueError):
    """Raised when a batch changes the data type of an existing column."""


def added_fields(stored: StructType, incoming: StructType) -> list[StructField]:
    """Return the fields ``incoming`` adds to ``stored``, made nullable for existing rows."""
    stored_types = {
        field.name.lower(): field.dataType.simpleString() for field in stored
    }
    new_fields, conflicts = [], []
    for field in incoming.toNullable():
        old_type = stored_types.get(field.name.lower())
        new_type = field.dataType.simpleString()
        if old_type is None:
            new_fields.append(StructField(field.name, field.dataType))
        elif old_type.lower() != new_type.lower():
            conflicts.append(f"{field.name} from {old_type} to {new_type}")
    if conflicts:
        raise SchemaConflictError(
            f"The load changes the type of {', '.join(conflicts)}"
        )
    return new_fields


def evolve_schema(stored: StructType, incoming: StructType) -> StructType:
    """Return the ``stored`` schema with any new fields from ``incoming`` appended."""
    return StructType([*stored, *added_fields(stored, incoming)])


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in its order and casing, filling missing ones with null."""
    existing_columns = {name.lower() for name in df.columns}
    return df.select(
        *[
            (
                col(identifier(field.name)).alias(field.name)
                if field.name.lower() in existing_columns
                else lit(None).cast(field.dataType).alias(field.name)
            )
            for field in schema
        ]
    )

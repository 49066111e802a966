"""Column-level change detection between two versions of a record."""

from collections.abc import Iterable

from pyspark.sql import Column

from ledgerdock.functions.lists import explode_rows_where
from ledgerdock.functions.values import to_text_sql
from ledgerdock.schemas import Field


def explode_changed_fields(fields: Iterable[Field], old: str, new: str) -> Column:
    """Generate one row per field that differs between ``old`` and ``new``, which name structs or aliases.

    Each row has ``column_name`` and both values as strings, in ``<old>_value`` and ``<new>_value``. The
    comparison is null-safe.
    """

    def build_case(field: Field) -> tuple[str, dict[str, str]]:
        values = {
            f"{side}_value": to_text_sql(f"{side}.{field.name}", field.data_type)
            for side in (old, new)
        }
        return f"{old}.{field.name} IS DISTINCT FROM {new}.{field.name}", {
            "column_name": f"'{field.name}'",
            **values,
        }

    return explode_rows_where(map(build_case, fields))

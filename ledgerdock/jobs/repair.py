"""Repair stored transactions corrupted by a loader's schema inference.

The loader parsed account numbers as integers, dropping leading zeros, and stored missing strings as ``NaN``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerdock.functions.lists import concat_matching_labels
from ledgerdock.schemas import TEXT, TRANSACTIONS
from ledgerdock.sources.table import Table

OPTIONAL_TEXT_COLUMNS = [
    field.name
    for field in TRANSACTIONS.fields
    if field.data_type == TEXT and not field.required
]

# Maps each column to a SQL predicate that detects corruption and an expression for the corrected value.
_REPAIR_RULES = {
    "account_number": (
        r"account_number RLIKE r'^[0-9]{1,9}\z'",
        "lpad(account_number, 10, '0')",
    ),
    **{name: (f"{name} = 'NaN'", "NULL") for name in OPTIONAL_TEXT_COLUMNS},
}


def repaired(transactions: DataFrame) -> DataFrame:
    """Apply the repair rules to every row and add ``changed_columns``, which is null for unchanged rows."""
    exprs = {
        name: expr(f"IF({predicate}, {fix}, {name})")
        for name, (predicate, fix) in _REPAIR_RULES.items()
    }
    changed_columns = concat_matching_labels(
        {name: predicate for name, (predicate, _) in _REPAIR_RULES.items()}
    )
    return transactions.withColumns({**exprs, "changed_columns": changed_columns})


def repair_history(table: Table) -> DataFrame:
    """Rewrite and publish any parts that contain corrupted rows, and return the rows that changed."""
    base = table.latest()
    changed = repaired(table.read_numbered(base.parts)).filter(
        "changed_columns IS NOT NULL"
    )
    if affected_parts := [
        base.parts[index] for (index,) in changed.select("part").distinct().collect()
    ]:
        table.publish(base, table.rewrite(base, affected_parts, repaired))
    return changed.select("transaction_id", *_REPAIR_RULES, "changed_columns")

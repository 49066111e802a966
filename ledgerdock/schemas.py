"""Target table definitions: columns, types and constraints."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
COUNT = LongType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)


@dataclass(frozen=True)
class Field:
    """A column of a target table. ``default`` applies only when the entire column is missing from a file."""

    name: str
    data_type: DataType = TEXT
    required: bool = False
    max_length: int | None = None
    default: str | None = None


@dataclass(frozen=True)
class Entity:
    """A target table. Its source provides every column except ``loaded_at``, as strings.

    The maximum value of ``peak_column`` is recorded on every write because the next run needs it.
    """

    name: str
    key: str
    fields: tuple[Field, ...]
    peak_column: str | None = None

    @property
    def source_fields(self) -> list[Field]:
        return [field for field in self.fields if field.name != "loaded_at"]

    @property
    def source_columns(self) -> list[str]:
        return [field.name for field in self.source_fields]

    @property
    def schema(self) -> StructType:
        """The storage schema. Parquet doesn't enforce constraints, so they are stored as column metadata."""
        return StructType(
            [
                StructField(
                    f.name,
                    f.data_type,
                    metadata={"required": f.required, "max_length": f.max_length},
                )
                for f in self.fields
            ]
        )

    @property
    def feed_schema(self) -> StructType:
        """The schema of a stored feed: record number, batch date and source columns as raw strings."""
        return build_schema(
            record_no=COUNT, batch_date=DATE, **dict.fromkeys(self.source_columns, TEXT)
        )

    @property
    def record_schema(self) -> StructType:
        """The schema of a typed record: source columns, batch date and record number."""
        column_types = {field.name: field.data_type for field in self.source_fields}
        return build_schema(**column_types, batch_date=DATE, record_no=COUNT)


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


TRANSACTIONS = Entity(
    "transactions",
    key="transaction_id",
    peak_column="transaction_date",
    fields=(
        Field("transaction_id", required=True, max_length=36),
        Field("account_id", required=True, max_length=20),
        Field("bsb", required=True, max_length=7),
        Field("account_number", required=True, max_length=10),
        Field("transaction_date", TIME, required=True),
        Field("amount", MONEY, required=True),
        Field("transaction_type", required=True, max_length=20),
        Field("merchant_name", max_length=100),
        Field("merchant_category", max_length=50),
        Field("merchant_state", max_length=3),
        Field("description"),
        Field("balance_after", MONEY),
        Field("channel", max_length=20),
        Field("status", max_length=20, default="SETTLED"),
        Field("loaded_at", TIME),
    ),
)

ACCOUNTS = Entity(
    "accounts",
    key="account_id",
    fields=(
        Field("account_id", required=True, max_length=20),
        Field("customer_id", required=True, max_length=20),
        Field("bsb", required=True, max_length=7),
        Field("account_number", required=True, max_length=10),
        Field("account_type", required=True, max_length=30),
        Field("open_date", DATE, required=True),
        Field("balance", MONEY, required=True),
        Field("credit_limit", MONEY),
        Field("loaded_at", TIME),
    ),
)

INGEST_RUNS = Entity(
    "ingest_runs",
    key="run_id",
    peak_column="run_id",
    fields=(
        Field("run_id", COUNT, required=True),
        Field("dag_id", max_length=100),
        Field("run_date", DATE, required=True),
        Field("rows_ingested", COUNT),
        Field("rows_rejected", COUNT),
        Field("status"),
        Field("started_at", TIME),
        Field("completed_at", TIME),
        Field("quality_issues"),
    ),
)

SOURCE_ENTITIES = (TRANSACTIONS, ACCOUNTS)

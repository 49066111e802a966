"""The tables that the load jobs maintain under one target location."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ledgerdock.schemas import ACCOUNTS, INGEST_RUNS, TEXT, TRANSACTIONS, Entity
from ledgerdock.sources.table import Table


class Warehouse:
    """The three tables in the ``raw`` namespace, plus a quarantine table for each source."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.transactions = self._raw_table(TRANSACTIONS)
        self.accounts = self._raw_table(ACCOUNTS)
        self.ingest_runs = self._raw_table(INGEST_RUNS)

    @property
    def raw_tables(self) -> dict[str, Table]:
        return {
            TRANSACTIONS.name: self.transactions,
            ACCOUNTS.name: self.accounts,
            INGEST_RUNS.name: self.ingest_runs,
        }

    def quarantine(self, entity: Entity) -> Table:
        """Return the table of a source's rejected records, with their lineage, raw values and rejection reasons."""
        schema = entity.feed_schema.add("source_file", TEXT).add("reasons", TEXT)
        return Table(self.spark, f"{self.location}/quarantine/{entity.name}", schema)

    def accepted(self, entity: Entity) -> Table:
        """Return the table of a source's typed records that passed validation without being loaded."""
        return self.derived(f"accepted_{entity.name}", entity.record_schema)

    def derived(self, name: str, schema: StructType | str) -> Table:
        """Return a table that a job derives from the sources or the raw tables."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return Table(self.spark, f"{self.location}/derived/{name}", schema)

    def create(self) -> None:
        """Create any missing raw tables, leaving existing ones unchanged."""
        for table in self.raw_tables.values():
            table.create()

    def register(self, schema: str = "raw") -> None:
        """Register views such as ``raw.transactions`` in the session catalog, for SQL and downstream tools.

        Each view is pinned to the version that was current when it was registered, so call this after each run.
        """
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        for name, table in self.raw_tables.items():
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {schema}.{name} AS {table.as_sql()}"
            )

    def _raw_table(self, entity: Entity) -> Table:
        return Table(
            self.spark,
            f"{self.location}/raw/{entity.name}",
            entity.schema,
            entity.peak_column,
        )

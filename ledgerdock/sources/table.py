"""Versioned Parquet tables with atomic commits.

Spark writes rows to a new folder under ``data/``, which stays invisible to readers until a manifest
under ``versions/`` references it. Nothing is rewritten in place, so a failed job leaves the table
unchanged and every earlier version stays readable. Manifests reference a table's own folders by
relative path, so the table can be copied or mounted elsewhere.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import reduce
from typing import Self
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructField, StructType

from ledgerdock.schemas import TEXT
from ledgerdock.sources import storage


@dataclass(frozen=True)
class Part:
    """One data folder of a table. The name is an idempotency key that lets a retried step find its earlier output."""

    name: str | None
    path: str
    rows: int
    peak: datetime | int | None = None
    low: datetime | int | None = None

    def overlaps(self, start: datetime | int, end: datetime | int) -> bool:
        """Return whether the part may contain a ``peak_column`` value between ``start`` and ``end``, inclusive."""
        return (
            self.peak is not None
            and self.peak >= start
            and (self.low is None or self.low <= end)
        )


@dataclass(frozen=True)
class Version:
    """A snapshot of a table's parts. Version -1 means that the table has not been created yet."""

    number: int
    parts: tuple[Part, ...]

    @property
    def rows(self) -> int:
        return sum(part.rows for part in self.parts)

    @property
    def peak(self) -> datetime | int | None:
        return max(
            (part.peak for part in self.parts if part.peak is not None), default=None
        )

    def named(self, name: str | None) -> list[Part]:
        return [part for part in self.parts if name is not None and part.name == name]

    def added_since(self, earlier: Self) -> list[Part]:
        old_parts = set(earlier.parts)
        return [part for part in self.parts if part not in old_parts]


class Table:
    """A versioned table that supports one writer at a time.

    Each commit specifies the ``base`` version it was computed from, and raises FileExistsError if a newer
    version has been published. Each part stores min/max statistics for ``peak_column``, a timestamp or integer
    column, so the table's maximum is available without a scan and range reads can prune parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        peak_column: str | None = None,
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.peak_column = peak_column
        self._last_seen = Version(-1, ())

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Self:
        """Open an existing table using the schema in its latest manifest."""
        number = _find_latest_version(spark, location)
        if number < 0:
            raise FileNotFoundError(f"No published table at {location}")
        manifest = _read_manifest(spark, location, number)
        return cls(
            spark,
            location,
            StructType.fromJson(manifest["schema"]),
            manifest["peak_column"],
        )

    def latest(self) -> Version:
        """Return the latest published version."""
        version = self._last_seen
        number = _find_latest_version(self.spark, self.location, version.number)
        if number > version.number:
            version = self._last_seen = self.version(number)
        return version

    def version(self, number: int) -> Version:
        """Load a version by number. Version numbers start at 0."""
        manifest = _read_manifest(self.spark, self.location, number)
        return Version(
            number, tuple(self._part_from(**entry) for entry in manifest["parts"])
        )

    def history(self, limit: int | None = None) -> list[Version]:
        """Return all versions, or the latest ``limit`` versions, oldest first."""
        num_versions = self.latest().number + 1
        return [
            self.version(number)
            for number in range(num_versions)[-(limit or num_versions) :]
        ]

    def unused_folders(self, keep: int) -> list[str]:
        """List data folders not referenced by the last ``keep`` versions: superseded data and unpublished writes.

        Nothing is deleted. Before deleting them, callers must ensure that no job is writing to the table.
        """
        root = f"{self.location}/data/"
        used = {
            part.path.removeprefix(root).split("/")[0]
            for version in self.history(keep)
            for part in version.parts
        }
        return [
            root + name
            for name in storage.list_names(self.spark, root)
            if name not in used
        ]

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, the latest by default. Later commits don't affect the result."""
        return self.read_parts((version or self.latest()).parts)

    def read_parts(self, parts: Iterable[Part]) -> DataFrame:
        """Read only the given parts, whether or not they are published."""
        return self.spark.read.schema(self.schema).parquet(
            *(part.path for part in parts)
        )

    def read_around(self, start: datetime | int, end: datetime | int) -> DataFrame:
        """Read the parts that overlap a range. Parquet statistics provide no data skipping for ``timestamp_ntz``."""
        return self.read_parts(
            part for part in self.latest().parts if part.overlaps(start, end)
        )

    def read_numbered(self, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts, adding a ``part`` column with each part's index in ``parts``."""
        scans = [
            self.read_parts([part]).withColumn("part", lit(index))
            for index, part in enumerate(parts)
        ]
        return reduce(
            DataFrame.union, scans or [self.read_parts([]).withColumn("part", lit(0))]
        )

    def as_sql(self) -> str:
        """Return a SELECT statement over the latest version, for readers that don't use this library."""
        typed_nulls = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self.schema
        )
        paths = (
            storage.qualify_path(self.spark, part.path) for part in self.latest().parts
        )
        scans = (
            f"SELECT {', '.join(self._columns())} FROM parquet.`{path}`"
            for path in paths
        )
        return " UNION ALL ".join([f"SELECT {typed_nulls} WHERE false", *scans])

    def create(self) -> None:
        """Publish an empty table if it doesn't already exist."""
        base = self.latest()
        if base.number < 0:
            self.publish(base, [])

    def adopt(self, path: str) -> None:
        """Add existing Parquet data to the table by reference, without copying it."""
        base = self.latest()
        path = storage.qualify_path(self.spark, path)
        if not base.named(path):
            [stats] = (
                self.spark.read.schema(self.schema)
                .parquet(path)
                .agg(*self._figures())
                .collect()
            )
            self.extend(base, [Part(path, path, *stats)])

    def clone(self, source: Self) -> None:
        """Publish a shallow clone of the latest version of ``source``, referencing its folders in place."""
        parts = (
            replace(part, path=storage.qualify_path(self.spark, part.path))
            for part in source.latest().parts
        )
        self.publish(self.latest(), parts)

    def append(
        self, df: DataFrame, name: str | None = None, base: Version | None = None
    ) -> Version:
        """Append rows. An empty DataFrame leaves no files and creates no new version."""
        base = base or self.latest()
        return self.extend(base, self.write_part(df, name))

    def append_once(self, df: DataFrame, name: str) -> DataFrame:
        """Append rows using ``name`` as an idempotency key, and return the rows stored under that name."""
        version = self.latest()
        if not version.named(name):
            version = self.append(df, name, version)
        return self.read_parts(version.named(name))

    def replace_part(self, df: DataFrame, name: str) -> Version:
        """Write rows under ``name``, replacing any existing parts with that name."""
        base = self.latest()
        return self.publish(
            base,
            [part for part in base.parts if part.name != name]
            + self.write_part(df, name),
        )

    def replace(
        self, df: DataFrame, name: str | None = None, base: Version | None = None
    ) -> Version:
        """Overwrite the table by publishing a new version that contains only ``df``."""
        base = base or self.latest()
        return self.publish(base, self.write_part(df, name))

    def restore(self, number: int) -> Version:
        """Roll back by republishing the parts of an earlier version."""
        return self.publish(self.latest(), self.version(number).parts)

    def write_part(self, df: DataFrame, name: str | None = None) -> list[Part]:
        """Write ``df`` as a single unpublished part. Returns an empty list if there are no rows."""
        folder = storage.UniqueFolder(self.spark, f"{self.location}/data", "rows")
        observation = Observation()
        storage.write_parquet(
            df.selectExpr(*self._columns()).observe(observation, *self._figures()),
            folder.path,
        )
        part = Part(name, folder.path, **observation.get)
        if part.rows:
            return [part]
        folder.discard()
        return []

    def write_parts(self, df: DataFrame, by: str) -> list[Part]:
        """Partition by column ``by`` and write one unpublished part, named ``by=value``, per plain string value."""
        folder = storage.UniqueFolder(self.spark, f"{self.location}/data", "rows")
        storage.write_parquet(df.selectExpr(*self._columns(), by), folder.path, [by])
        written_df = self.spark.read.schema(
            StructType([*self.schema, StructField(by, TEXT)])
        ).parquet(folder.path)
        parts = [
            Part(f"{by}={value}", f"{folder.path}/{by}={value}", *stats)
            for value, *stats in sorted(
                written_df.groupBy(by).agg(*self._figures()).collect()
            )
        ]
        if not parts:
            folder.discard()
        return parts

    def rewrite(
        self,
        base: Version,
        affected: Sequence[Part],
        func: Callable[[DataFrame], DataFrame],
    ) -> list[Part]:
        """Apply ``func`` to the ``affected`` parts of ``base``. Return parts to publish, keeping order and names."""
        new_parts = (
            self.write_parts(func(self.read_numbered(affected)), "part")
            if affected
            else []
        )
        replacements = {
            affected[int(part.name.removeprefix("part="))]: part for part in new_parts
        }
        emptied = set(affected) - replacements.keys()
        return [
            replace(replacements.get(part, part), name=part.name)
            for part in base.parts
            if part not in emptied
        ]

    def extend(self, base: Version, new_parts: list[Part]) -> Version:
        """Publish ``base`` with ``new_parts`` appended, or return ``base`` if there are none."""
        return self.publish(base, [*base.parts, *new_parts]) if new_parts else base

    def publish(self, base: Version, parts: Iterable[Part]) -> Version:
        """Commit ``parts`` as the next version after ``base``."""
        version = Version(base.number + 1, tuple(parts))
        manifest = {
            "schema": self.schema.jsonValue(),
            "peak_column": self.peak_column,
            "parts": [
                asdict(part) | {"path": part.path.removeprefix(f"{self.location}/")}
                for part in version.parts
            ],
        }
        manifest_json = json.dumps(manifest, default=datetime.isoformat)
        storage.create_file(
            self.spark,
            f"{self.location}/versions",
            f"{version.number}.json",
            manifest_json.encode(),
        )
        self._last_seen = version
        return version

    def _part_from(
        self, name: str | None, path: str, rows: int, **bounds: str | int | None
    ) -> Part:
        location = path if urlsplit(path).scheme else f"{self.location}/{path}"
        timestamps = {
            key: datetime.fromisoformat(value)
            for key, value in bounds.items()
            if isinstance(value, str)
        }
        return Part(name, location, rows, **bounds | timestamps)

    def _columns(self) -> list[str]:
        return [f"`{name}`" for name in self.schema.names]

    def _figures(self) -> list[Column]:
        bounds = (
            [f"max({self.peak_column}) AS peak", f"min({self.peak_column}) AS low"]
            if self.peak_column
            else []
        )
        return [expr(agg_expr) for agg_expr in ("count(*) AS rows", *bounds)]


def publish_table(df: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at ``location`` with ``df`` and read back the published version."""
    table = Table(df.sparkSession, location, df.schema)
    return table.read(table.replace(df))


def _find_latest_version(
    spark: SparkSession, location: str, known_version: int = -1
) -> int:
    """Find the latest version by exponential search. Version numbers are contiguous, so no listing is needed."""
    step = 1
    while step:
        if storage.exists(spark, f"{location}/versions/{known_version + step}.json"):
            known_version = known_version + step
            step = 2 * step
        else:
            step //= 2
    return known_version


def _read_manifest(spark: SparkSession, location: str, number: int) -> dict:
    return json.loads(storage.read_text(spark, f"{location}/versions/{number}.json"))

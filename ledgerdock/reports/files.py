"""Structural checks on archived source files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    nullif,
    sha2,
    size,
    transform,
    when,
)

from ledgerdock.functions.csv_text import count_fields, split_fields, split_records
from ledgerdock.operators.keyed import with_group_aggregates
from ledgerdock.schemas import SOURCE_ENTITIES
from ledgerdock.sources.storage import materialize


def file_structure_report(archive: DataFrame) -> DataFrame:
    """Report each file's header drift, records with too few or too many fields, and the file it duplicates, if any."""
    expected_columns = coalesce(
        *(when(col("entity") == e.name, lit(e.source_columns)) for e in SOURCE_ENTITIES)
    )
    parsed = (
        archive.filter(col("entity").isin(*(entity.name for entity in SOURCE_ENTITIES)))
        .withColumn("lines", split_records(col("content")))
        .select(
            "file_id",
            "entity",
            sha2("content", 256).alias("digest"),
            expected_columns.alias("expected"),
            coalesce(split_fields(get("lines", 0)), array()).alias("header"),
            transform(F.slice("lines", 2, size("lines")), count_fields).alias("widths"),
        )
    )
    file_stats = parsed.selectExpr(
        "file_id",
        "entity",
        "size(header) AS header_fields",
        "nullif(array_join(array_except(expected, header), ','), '') AS absent_columns",
        "size(filter(header, name -> NOT array_contains(expected, name))) AS unknown_fields",
        "array_intersect(header, expected) <> array_intersect(expected, header) AS reordered",
        "bigint(size(widths)) AS records",
        "bigint(size(filter(widths, width -> width < size(header)))) AS short_records",
        "bigint(size(filter(widths, width -> width > size(header)))) AS long_records",
        "digest",
    )
    # Materialize so file contents are parsed once; duplicate detection compares only their hashes.
    aggregates = {"first": (F.min, "file_id")}
    with_first_id = with_group_aggregates(
        materialize(file_stats), ["entity", "digest"], col("file_id"), aggregates
    )
    return with_first_id.select(
        *file_stats.drop("digest").columns, nullif("first", "file_id").alias("copy_of")
    )

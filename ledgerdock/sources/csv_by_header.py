"""Read CSV files using each file's own header, from thousands of small files to a single very large one."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get

from ledgerdock.functions.csv_text import ends_in_quotes, split_fields, split_records
from ledgerdock.operators.lookups import lookup_join
from ledgerdock.operators.sizes import MEGABYTE
from ledgerdock.schemas import Entity, Field
from ledgerdock.sources.csv_blocks import assemble_records
from ledgerdock.sources.storage import materialize, scratch_folder

# Files up to this size are read as a single row and then split into records. Larger files are read in blocks.
WHOLE_FILE_BYTES = 32 * MEGABYTE


def read_by_header(
    spark: SparkSession,
    location: str | list[str],
    entity: Entity,
    scratch: str | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Recursively read raw records from one or more locations, mapping fields to the entity's columns by name.

    ``record_no`` is a data record's 1-based position in its ``source_file``, unless the files are ``numbered`` and
    provide it themselves. Short records are padded with nulls; long ones are flagged ``too_many_fields``. A record
    with a quote that is never closed in its file ends at the line break and is flagged ``unclosed_quote``. Columns
    missing from the header take their declared defaults.

    Small files need one scan and no shuffle. Large files are staged in the ``scratch`` folder, with the same result.
    """
    names = [*entity.source_columns, "record_no"]
    is_small = f"_metadata.file_size <= {WHOLE_FILE_BYTES}"
    contents = spark.read.text(
        location, wholetext=True, recursiveFileLookup=True
    ).filter(is_small)
    lines = spark.read.text(location, lineSep="\n", recursiveFileLookup=True).filter(
        f"NOT {is_small}"
    )
    records = _parse_small_files(contents, names)
    if not lines.isEmpty():
        records = records.unionByName(
            _parse_large_files(lines, names, scratch or scratch_folder(spark, "lines"))
        )
    return records.withColumn("fields", split_fields(col("record"))).select(
        *(expr(_field_value_sql(field)) for field in entity.source_fields),
        expr("size(fields) > width AS too_many_fields"),
        ends_in_quotes(col("record"), starts_in_quotes=False).alias("unclosed_quote"),
        "source_file",
        expr("get(fields, record_no_place)" if numbered else "record_no")
        .try_cast("bigint")
        .alias("record_no"),
    )


def _parse_small_files(contents: DataFrame, names: list[str]) -> DataFrame:
    files = contents.select(
        col("_metadata.file_path").alias("source_file"),
        split_records(col("value")).alias("records"),
    )
    return (
        _with_column_positions(files, get("records", 0), names)
        .selectExpr(
            "* EXCEPT (records)", "posexplode_outer(records) AS (record_no, record)"
        )
        .filter("record_no > 0")
    )


def _parse_large_files(lines: DataFrame, names: list[str], scratch: str) -> DataFrame:
    records = assemble_records(lines, scratch)
    headers = _with_column_positions(
        records.filter("record_no = 0").select("source_file", "record"),
        col("record"),
        names,
    )
    headers = materialize(headers.drop("record"), f"{scratch}/headers")
    return lookup_join(
        records.filter("record_no > 0"), headers, "source_file", spread_by="record_no"
    )


def _with_column_positions(
    files: DataFrame, header: Column, names: list[str]
) -> DataFrame:
    """Add the header's field count (``width``) and each column's 0-based position, or -1 if it is missing."""
    position_exprs = (
        f"int(array_position(header, '{name}')) - 1 AS {name}_place" for name in names
    )
    with_header = files.withColumn("header", split_fields(header))
    return with_header.selectExpr(
        *files.columns, "size(header) AS width", *position_exprs
    )


def _field_value_sql(field: Field) -> str:
    value_expr = f"get(fields, {field.name}_place)"
    if field.default is not None:
        value_expr = f"IF({field.name}_place < 0, '{field.default}', {value_expr})"
    return f"{value_expr} AS {field.name}"

"""Utilities for distributing code, vocabularies and text to the executors' Python workers."""

import io
import os
import zipfile
from collections.abc import Callable, Hashable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

import ledgerdock
from ledgerdock.llm.arrays import flatten_binary_array, iter_chunk_bounds
from ledgerdock.sources import storage

# Bytes of text a worker processes at once. Bounds memory use regardless of Spark's batch size.
TEXT_BYTES = 4 * 2**20

_shipped_contexts = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip in the shared folder so workers can import it without installing it."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(ledgerdock.__file__).parent
    archive = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = storage.qualify_path(spark, storage.scratch_folder(spark, "code"))
        storage.create_file(spark, folder, "ledgerdock-modules.zip", archive.getvalue())
        spark.sparkContext.addPyFile(f"{folder}/ledgerdock-modules.zip")
    _shipped_contexts.add(spark.sparkContext)


def read_vocabulary_file(path: str | None, default_name: str) -> bytes:
    """Read a tokenizer file, by default from ``TOKENIZER_DIR``. Workers receive its contents, not its path."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


@lru_cache(maxsize=1)
def resident(build: Callable[[Any], Any], source: Hashable) -> Any:
    """Return ``build(source)``, cached with its state across a worker's tasks until another object is built."""
    return build(source)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch of non-null texts into slices of at most ``TEXT_BYTES``. An oversized text gets its own slice."""
    for start, stop in iter_chunk_bounds(flatten_binary_array(texts)[1], TEXT_BYTES):
        yield slice(start, stop)
    # Arrow's pool retains freed memory, which the worker's next task may need for NumPy.
    pa.default_memory_pool().release_unused()


def text_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to slices of non-null texts."""
    ship_library(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                function(texts[text_slice]) for text_slice in text_slices(texts)
            )

    # Mark as nondeterministic so the optimiser doesn't duplicate the call in every filter and column that uses it.
    return arrow_udf(process_batches, return_type).asNondeterministic()

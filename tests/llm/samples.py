"""Small test corpora. All texts and vectors here are synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgerdock.sources.data_folder import table_path

SYLLABLES = ("ka", "lo", "mi", "ter", "on", "sha", "vu", "é", "ñi", "pra", "ding", "zö")

# Common edge cases: null, empty and whitespace-only text, unusual characters, and long repetitive strings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "x",
    "Two Words",
    "  lead and  trail  ",
    "12345 67.89 !!!",
    "ÀÉÎ İstanbul ΟΔΟΣ é ﬁ ẞ",
    "漢字かな交じり文 😀🧑‍🚀 \U000e0041",
    "nul\x00byte\x0bform\x0cfeed\x1c\x85no break ",
    "▁marks▁▁ <s> </s> <unk> <0x41> <|endoftext|> it's ,.",
    " " * 70 + "indented" + " " * 33,
    "a" * 3000,
    "ab " * 1500,
]


def generate_text(
    seed: int, num_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def document_table(rows: Iterable[tuple[int | None, str | None]]) -> pa.Table:
    return _table(rows, doc_id=pa.int64(), text=pa.string())


def embedding_table(rows: Iterable[tuple[int | None, list | None]]) -> pa.Table:
    return _table(rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(document_table(rows))


def embeddings(
    spark: SparkSession, rows: Iterable[tuple[int | None, list | None]]
) -> DataFrame:
    return spark.createDataFrame(embedding_table(rows))


def write_data_folder(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, table_path(str(folder), name))
    return str(folder)


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(rows: Iterable[tuple], **column_types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )

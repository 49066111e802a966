"""Test that each pipeline stage applies its changes and leaves clean documents unchanged."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerdock.llm.packing import DEFAULT_TOKENIZER
from ledgerdock.sources.storage import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    document_table,
    documents,
    generate_text,
    vocabulary_path,
)
from tests.rows import assert_same_rows, collect_rows

# Synthetic corpus with one test case per stage.
LINES = "\n".join(generate_text(seed, 3) for seed in range(3))
LONG = generate_text(10, 30_000)
QUOTED = generate_text(11, 60)
CLEAN_DOCS = {1: f"{LINES}\n{QUOTED}", 2: LONG, 3: generate_text(12, 50)}
DIRTY_DOCS = {
    4: "12345 !!!",
    5: None,
    6: f"{generate_text(13, 20)}\n{LINES}",
    7: LINES,
    8: LONG.replace("ka", "KA"),
    9: f"kalo mi ({QUOTED}) teron",
}
EXPECTED_AFTER_STAGE = {
    "language_id": {doc_id: DIRTY_DOCS[doc_id] for doc_id in (6, 7, 8, 9)},
    "line_dedup": {6: generate_text(13, 20), 8: DIRTY_DOCS[8], 9: DIRTY_DOCS[9]},
    "simhash_near_dedup": {6: generate_text(13, 20), 9: DIRTY_DOCS[9]},
    "suffix_array_dedup": {6: generate_text(13, 20), 9: "kalo mi () teron"},
}


def corpus(texts: dict[int, str | None]) -> pa.Table:
    table = document_table(texts.items())
    extra_columns = {
        "lang": "aa",
        "source": None,
        "score": "own",
        "kept_text": "own",
        "other": "own",
    }
    for name, value in extra_columns.items():
        table = table.append_column(name, pa.array([value] * len(texts), pa.string()))
    return table.append_column(
        "n_chars", pa.array([text and len(text) for text in texts.values()], pa.int64())
    )


def test_each_stage_returns_expected_rows_and_preserves_schema(spark, tmp_path):
    docs_df = spark.createDataFrame(corpus(CLEAN_DOCS | DIRTY_DOCS))
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(
            stage(spark, docs_df, str(tmp_path)), f"{tmp_path}/{name}"
        )
        assert docs_df.dtypes == expected_dtypes
        assert_same_rows(
            docs_df, corpus(CLEAN_DOCS | EXPECTED_AFTER_STAGE[name]).to_pylist()
        )


@pytest.mark.parametrize(
    "texts, kept",
    [
        (
            CLEAN_DOCS | DIRTY_DOCS,
            CLEAN_DOCS | EXPECTED_AFTER_STAGE["suffix_array_dedup"],
        ),
        ({}, {}),
    ],
)
def test_run_packs_exactly_the_retained_text(spark, tmp_path, texts, kept):
    pieces = collect_rows(
        corpus_pipeline.run(
            spark, write_data_folder(tmp_path, documents=corpus(texts))
        ).orderBy("start")
    )

    tokenizer = Tokenizer.from_file(vocabulary_path(DEFAULT_TOKENIZER))
    assert {piece["doc_id"] for piece in pieces} == kept.keys()
    for doc_id, text in kept.items():
        token_ids = np.frombuffer(
            b"".join(piece["ids"] for piece in pieces if piece["doc_id"] == doc_id),
            "<u4",
        )
        assert token_ids.tolist() == tokenizer.encode(
            text, add_special_tokens=False
        ).ids + [1]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_unlabelled_edge_cases_and_duplicates(
    spark, tmp_path, name, stage
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 30)),
        (99, generate_text(2, 30)),
        (99, generate_text(2, 30)),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("long")}
    )

    doc_ids = [
        row["doc_id"] for row in collect_rows(stage(spark, docs_df, str(tmp_path)))
    ]

    assert (doc_ids.count(None), doc_ids.count(99)) == (
        1,
        1 if name == "simhash_near_dedup" else 2,
    )
    assert (0 in doc_ids) == (name != "language_id")


def test_line_dedup_drops_boilerplate_lines_and_boilerplate_only_documents(spark):
    footer = generate_text(20, 15)
    docs_df = spark.createDataFrame(
        corpus({1: f"one\n{footer}", 2: f"two\n{footer}\nthree", 3: footer})
    )
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, "")
    assert_same_rows(
        deduped_df, corpus({1: f"one\n{footer}", 2: "two\nthree"}).to_pylist()
    )


def test_drops_documents_with_ambiguous_language(spark, tmp_path):
    rows = [
        (1, "kalo kalo", "aa"),
        (2, "schein schein", "bb"),
        (3, "both", "aa"),
        (4, "both", "bb"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs_df, "").collect()
    ) == [1, 2]

"""Tests that every operator handles empty input, and that extra columns neither affect results nor get modified."""

import pytest
from pyspark.sql.functions import col, create_map, lit

from ledgerdock.llm.embedding_dedup import embedding_groups
from ledgerdock.llm.language_id import fit_language_model, identify_languages
from ledgerdock.llm.licenses import scan_licenses
from ledgerdock.llm.line_dedup import remove_repeated_lines
from ledgerdock.llm.packing import pack_pieces, token_pieces
from ledgerdock.llm.piece_encoding import (
    decode_pieces,
    encode_and_decode,
    encode_pieces,
)
from ledgerdock.llm.sharding import assign_shards
from ledgerdock.llm.simhash import drop_near_duplicates
from ledgerdock.llm.substring_dedup import remove_repeated_strings
from ledgerdock.llm.top_k import build_index, search_top_k
from tests.llm.samples import documents, generate_text
from tests.rows import assert_same_rows, collect_rows

# The operators' output and intermediate column names, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    text_hash document row key key_0 number upto everything place slice salt passed cell count offset sequence_id shard
    slot fingerprint component_id kept first bytes batch home block stop removed_spans removed_runs kept_text kept_bytes
    ids decoded notices license category coverage lang_pred SCORE draw language width digest rank query_id a.b
""".split()

COLUMN_PRESERVING_OPERATORS = {
    "near duplicates": drop_near_duplicates,
    "lines": remove_repeated_lines,
    "shards": lambda df: assign_shards(df, 3),
    "pieces": lambda df: decode_pieces(encode_pieces(df)),
    "round trip": encode_and_decode,
    "licenses": scan_licenses,
    "packing": lambda df: pack_pieces(
        df.withColumns({"start": lit(0), "length": col("doc_id") + 1}), 8
    ),
    "languages": lambda df: identify_languages(df, fit_language_model(df, passes=1)),
    "strings": remove_repeated_strings,
}
FIXED_SCHEMA_OPERATORS = {
    "tokens": token_pieces,
    "search": lambda df: search_top_k(build_index(df), df, 2),
    "vector groups": embedding_groups,
}
OPERATORS = COLUMN_PRESERVING_OPERATORS | FIXED_SCHEMA_OPERATORS


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_input_and_conflicting_column_names(spark, name):
    operator = OPERATORS[name]
    text = (
        "\n".join(generate_text(seed, 9) for seed in range(4))
        + "\nAll rights reserved."
    )
    input_df = documents(
        spark, [(1, text), (2, text), (3, generate_text(9, 40)), (4, None)]
    ).selectExpr(
        "*",
        "IF(doc_id < 3, 'aa', NULL) AS lang",
        "doc_id AS vec_id",
        "array(1F, float(doc_id DIV 3)) AS embedding",
    )
    expected_df = operator(input_df)
    output_columns = {column.lower() for column in expected_df.columns}

    empty_result_df = operator(input_df.filter("doc_id < 0"))
    conflict_result_df = operator(
        input_df.withColumns(
            {
                column: create_map(lit(1), lit(column))
                for column in CONFLICTING_COLUMN_NAMES
            }
        )
    )

    assert (
        empty_result_df.dtypes == expected_df.dtypes and empty_result_df.collect() == []
    )
    passthrough_values = {
        column: [(1, column)]
        for column in CONFLICTING_COLUMN_NAMES
        if name in COLUMN_PRESERVING_OPERATORS and column.lower() not in output_columns
    }
    assert_same_rows(
        conflict_result_df,
        [row | passthrough_values for row in collect_rows(expected_df)],
    )

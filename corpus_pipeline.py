"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's full output. All but the last preserve the
document schema. Results are checkpointed to Parquet between stages, so losing an executor recomputes at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, crc32, lit, size, struct, when

from ledgerdock.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
)
from ledgerdock.llm.line_dedup import BoilerplateThresholds, remove_repeated_lines
from ledgerdock.llm.packing import pack_pieces, token_pieces
from ledgerdock.llm.simhash import drop_near_duplicates
from ledgerdock.llm.substring_dedup import remove_repeated_strings
from ledgerdock.operators.sizes import repartition_small_scan
from ledgerdock.sources.data_folder import table_path
from ledgerdock.sources.storage import materialize, temporary_folder

MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters, or a low-confidence language prediction.

    The model is trained on the documents' own labels. If none are labeled, only the check for letters applies.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = identify_languages(_nest_columns(docs), model)
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return _unnest_columns(predictions.filter(is_known), "text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate boilerplate and blocks of three or more lines, keeping the first copy. Drop documents left blank."""
    return _apply_removals(
        remove_repeated_lines(
            _nest_columns(docs), min_lines=3, boilerplate=BoilerplateThresholds()
        ),
        "removed_runs",
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Of each group of near duplicates or repeated rows, keep one row of the smallest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that appear in an earlier document. Drop documents left blank."""
    return _apply_removals(
        remove_repeated_strings(_nest_columns(docs), length=50), "removed_spans"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the chunks, with their token ids, into 2,048-token sequences."""
    return pack_pieces(token_pieces(docs, capacity=2048), capacity=2048).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", drop_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the final output is retained in the shared folder."""
    docs = repartition_small_scan(
        spark.read.parquet(table_path(sf_dir, "documents")), "doc_id"
    )
    with temporary_folder(spark, "corpus") as folder:
        for name, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{name}")
        return materialize(STAGES[-1][1](spark, docs, sf_dir))


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest the other columns in the ``other`` struct so operators can't overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("other")
    )


def _unnest_columns(df: DataFrame, text_col: str) -> DataFrame:
    return df.select(col("other").withField("text", col(text_col)).alias("row")).select(
        "row.*"
    )


def _apply_removals(df: DataFrame, removals_col: str) -> DataFrame:
    """For documents with removals, set the text and its length from ``kept_text`` and drop any left blank."""
    is_changed = size(removals_col) > 0
    if "n_chars" in df.schema["other"].dataType.names:
        n_chars = when(is_changed, char_length("kept_text")).otherwise(
            col("other.n_chars")
        )
        df = df.withColumn("other", col("other").withField("n_chars", n_chars))
    return _unnest_columns(
        df.filter(~is_changed | col("kept_text").rlike(r"\S")), "kept_text"
    )

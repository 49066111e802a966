"""Queries that run each operator with standard parameters on a full table. Each takes (spark, data_dir).

The data folder holds ``documents.parquet`` or ``embeddings.parquet``. Texts and token ids are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, expr, lit

from ledgerdock.llm.embedding_dedup import embedding_groups
from ledgerdock.llm.language_id import fit_language_model, identify_languages
from ledgerdock.llm.licenses import scan_licenses
from ledgerdock.llm.line_dedup import BoilerplateThresholds, remove_repeated_lines
from ledgerdock.llm.packing import pack_pieces, token_pieces
from ledgerdock.llm.piece_encoding import encode_and_decode
from ledgerdock.llm.sharding import assign_shards
from ledgerdock.llm.simhash import find_simhash_groups
from ledgerdock.llm.substring_dedup import remove_repeated_strings
from ledgerdock.llm.top_k import build_index, search_top_k
from ledgerdock.operators.sizes import repartition_small_scan
from ledgerdock.sources.data_folder import table_path


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its connected component at Hamming distance <= 2."""
    groups = find_simhash_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate boilerplate and runs of three or more lines, returning each document's text and removal counts."""
    return remove_repeated_lines(
        _read_documents(spark, data_dir),
        min_lines=3,
        boilerplate=BoilerplateThresholds(),
    ).select(
        "doc_id",
        col("kept_text").alias("text"),
        _total_span_length("removed_runs").alias("n_lines_removed"),
        expr("bigint(size(removed_runs)) AS n_runs"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards. ``law`` is ``rows``: row counts differ by at most one."""
    bytes_expr = "binary(coalesce(text, ''))"
    manifest = spark.read.parquet(table_path(data_dir, "documents")).selectExpr(
        "doc_id",
        f"length({bytes_expr}) + 1L AS size",
        f"crc32({bytes_expr}) AS text_crc32",
    )
    return assign_shards(manifest, shards=8, keys=manifest.columns).selectExpr(
        *manifest.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    return encode_and_decode(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices, their positions and the most restrictive license."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", "license", "category", "coverage", "notices"
    )


def best_scoring_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for every twentieth id, with components quantized to 1/64."""
    # Unlike floor, which returns integers, this preserves non-finite components.
    quantize_expr = "transform(embedding, x -> rint(64D * x) - int(rint(64D * x) > 64D * x)) AS embedding"
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).selectExpr(
        "vec_id", quantize_expr
    )
    top_k_df = search_top_k(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )
    return top_k_df.withColumn("score", col("score").try_cast("bigint"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9, its group and whether it is retained."""
    return embedding_groups(
        spark.read.parquet(table_path(data_dir, "embeddings")), min_cosine=0.9
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into 2,048-token sequences and return each piece's sequence and offset."""
    pieces = token_pieces(_read_documents(spark, data_dir), capacity=2048, end_id=1)
    return pack_pieces(
        pieces.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        ),
        capacity=2048,
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are marked ``held_out`` and not trained on."""
    documents = _read_documents(spark, data_dir).withColumn(
        "held_out", expr("crc32(string(doc_id)) % 3 <=> 1")
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document, returning removal counts and a digest of the rest."""
    return remove_repeated_strings(
        _read_documents(spark, data_dir).select("doc_id", "text"), length=50
    ).select(
        "doc_id",
        expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        _total_span_length("removed_spans").alias("n_removed"),
        expr("bigint(size(removed_spans)) AS n_spans"),
        expr("sha2(coalesce(kept_bytes, X''), 256) AS kept_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        spark.read.parquet(table_path(data_dir, "documents")), "doc_id"
    )


def _total_span_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )

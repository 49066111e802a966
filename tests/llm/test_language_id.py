"""Test the forward algorithm against brute-force segmentation, and predictions against held-out labels."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ledgerdock.llm import language_id, queries
from ledgerdock.llm.language_id import (
    fit_language_model,
    identify_languages,
    vocabulary_pieces,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    document_table,
    documents,
    generate_text,
)
from tests.rows import assert_same_rows, collect_rows, table_rows

# Syllables of two synthetic languages.
LANGUAGES = {
    "aa": ("ka", "lo", "mi", "the", "on"),
    "bb": ("sch", "ür", "ein", "ge", "on"),
}


def labelled_table(count: int) -> pa.Table:
    labels = [sorted(LANGUAGES)[doc_id % 2] for doc_id in range(count)]
    rows = (
        (doc_id, generate_text(doc_id, 30, LANGUAGES[label]))
        for doc_id, label in enumerate(labels)
    )
    return document_table(rows).append_column("lang", pa.array(labels))


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(spark.createDataFrame(labelled_table(40)))


def segmentations(text: bytes, piece_to_id: dict[bytes, int]) -> list[list[int]]:
    prefixes = (
        text[:size] for size in range(1, len(text) + 1) if text[:size] in piece_to_id
    )
    return [
        [piece_to_id[prefix], *rest]
        for prefix in prefixes
        for rest in segmentations(text[len(prefix) :], piece_to_id)
    ] or [[]]


def test_score_sums_over_every_segmentation(spark, model):
    piece_to_id = {
        piece: piece_id
        for piece_id, piece in enumerate(vocabulary_pieces(model.vocabulary))
    }
    probabilities = np.exp(np.frombuffer(model.log_probabilities)).reshape(
        len(piece_to_id), 2
    )
    assert probabilities.sum(axis=0) == pytest.approx([1, 1])
    normalized_texts = {
        "on": " on",
        "On, on!": " on on",
        "geka": " geka",
        "x1Ü": " x ü",
        "漢": " 漢",
    }

    for row in identify_languages(
        documents(spark, enumerate(normalized_texts)), model
    ).collect():
        paths = segmentations(normalized_texts[row.text].encode(), piece_to_id)
        joint = np.exp(model.log_priors) * sum(
            probabilities[path].prod(axis=0) for path in paths
        )
        assert row.lang_pred == model.languages[joint.argmax()]
        assert row.score == pytest.approx(joint.max() / joint.sum(), rel=1e-4)


@pytest.mark.parametrize("alphabet", ["漢字かな交じり文、。", "ภาษาไทย", "qxzjtheüß"])
def test_splits_unspaced_text_into_short_words_preserving_likelihood(model, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=3000))
    weights = np.frombuffer(model.log_probabilities).reshape(-1, 2)

    def compute_log_likelihood(words: pa.Array) -> np.ndarray:
        lattice = language_id.Lattice(language_id._automaton(model.vocabulary), words)
        return lattice.forward(weights[lattice.piece])[lattice.lasts].sum(axis=0)

    words, _ = language_id._words(pa.array([text]), model.vocabulary)

    assert max(map(len, words.to_pylist())) < 100
    assert compute_log_likelihood(words) == pytest.approx(
        compute_log_likelihood(pa.array([f" {text}"])), rel=1e-12
    )


def test_training_pass_uses_expected_piece_counts(spark):
    fitted_model = fit_language_model(
        spark.sql("SELECT 1 AS doc_id, 'then then' AS text, 'aa' AS lang"), passes=1
    )

    piece_to_id = {
        piece: piece_id
        for piece_id, piece in enumerate(vocabulary_pieces(fitted_model.vocabulary))
    }
    paths = segmentations(b" then", piece_to_id)
    counts = np.full(len(piece_to_id), language_id.SMOOTHING)
    weights = [len(piece_to_id) ** -len(path) for path in paths]
    for path, weight in zip(paths, weights):
        np.add.at(counts, path, 2 * weight / sum(weights))
    assert np.frombuffer(fitted_model.log_probabilities) == pytest.approx(
        np.log(counts / counts.sum())
    )


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    mostly_bb_text = f"{generate_text(1, 40_000, LANGUAGES['aa'])} {generate_text(2, 120_000, LANGUAGES['bb'])}"
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "😀 ½ …"]),
        (None, mostly_bb_text),
        (None, mostly_bb_text),
    ]

    predictions = identify_languages(documents(spark, rows), model).collect()

    for row in predictions:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in LANGUAGES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert [row.lang_pred for row in predictions if row.doc_id is None] == ["bb", "bb"]


def test_predicts_first_language_on_tie_and_undetermined_without_labels(spark):
    tied_df = spark.sql(
        "SELECT 1 AS doc_id, 'same words' AS text, explode(array('bb', 'aa', NULL)) AS lang"
    )
    assert identify_languages(tied_df, fit_language_model(tied_df)).first()[-2:] == (
        "aa",
        0.5,
    )
    assert identify_languages(
        tied_df, fit_language_model(tied_df.filter("lang IS NULL"))
    ).first()[-2:] == ("und", 0)


def test_sample_is_capped_per_language_and_priors_use_all_rows(spark):
    imbalanced_df = spark.createDataFrame(labelled_table(400)).filter(
        "lang = 'aa' OR doc_id = 1"
    )

    fitted_model = fit_language_model(imbalanced_df, documents_per_language=2)

    assert fitted_model.log_priors == pytest.approx(
        [math.log(200 / 201), math.log(1 / 201)]
    )
    min_log_probs = (
        np.frombuffer(fitted_model.log_probabilities).reshape(-1, 2).min(axis=0)
    )
    assert min_log_probs[1] - 1 < min_log_probs[0] < min_log_probs[1] + 1
    assert (
        identify_languages(imbalanced_df, fitted_model)
        .filter(col("lang_pred") != col("lang"))
        .isEmpty()
    )


def test_held_out_accuracy(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in table_rows(sample_dir, "documents")}
    held_out = collect_rows(
        queries.predicted_languages(spark, sample_dir).filter("held_out")
    )
    assert len(held_out) == pytest.approx(len(labels) / 3, rel=0.15)
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out]) > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    table = labelled_table(60)
    baseline = collect_rows(
        queries.predicted_languages(
            spark, write_data_folder(tmp_path_factory.mktemp("a"), documents=table)
        )
    )
    held_out_ids = {row["doc_id"] for row in baseline if row["held_out"]}
    assert held_out_ids == {
        doc_id for doc_id in range(60) if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    labels = [
        "leak" if doc_id in held_out_ids else label
        for doc_id, label in enumerate(table["lang"].to_pylist())
    ]
    relabelled_dir = write_data_folder(
        tmp_path_factory.mktemp("b"),
        documents=table.set_column(2, "lang", pa.array(labels)),
    )
    assert_same_rows(queries.predicted_languages(spark, relabelled_dir), baseline)

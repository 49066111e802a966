"""Language identification using one unigram model per language over a fixed vocabulary of subword pieces.

The likelihood of a text is the product of piece probabilities summed over all segmentations, computed with the forward
algorithm. Text is split into words before each space and at any other boundary that no piece can span, such as between
Chinese characters, so the likelihood factorizes over words. The probabilities are fitted by expectation maximization
(EM); the vocabulary comes from a public tokenizer and is never updated.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit
from sentencepiece import SentencePieceProcessor

from ledgerdock.llm.arrays import flatten_binary_array, runs, iter_chunk_bounds
from ledgerdock.llm.piece_encoding import DEFAULT_MODEL, get_normal_pieces
from ledgerdock.llm.rows import hash_partition_id, partition_count, workspace
from ledgerdock.llm.words import WordCache, split_words, build_boundary_table
from ledgerdock.llm.workers import (
    sanitized_text,
    resident,
    ship_library,
    text_slices,
    text_udf,
    read_vocabulary_file,
)
from ledgerdock.sources.storage import materialize

UNDETERMINED = "und"
# A column with more distinct labels is not a language column. Also bounds the model size (pieces x languages).
MAX_LANGUAGES = 1000
SMOOTHING = 0.05

_LATTICE_BYTES = 2**17
_WORDS_PER_TASK = 20_000
_LETTER = regex.compile(r"\p{L}")
# Map ASCII digits, punctuation and control characters to spaces. Each space starts a new word.
_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 127 or chr(b) in string.ascii_letters else ord(" ") for b in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``log_probabilities`` is a serialized float64 matrix of shape (pieces, languages)."""

    vocabulary: bytes
    languages: tuple[str, ...]
    log_priors: tuple[float, ...]
    log_probabilities: bytes


def fit_language_model(
    labeled_df: DataFrame,
    documents_per_language: int = 1000,
    passes: int = 3,
    vocabulary_path: str | None = None,
) -> LanguageModel:
    """Fit a model on the rows with a non-empty ``text`` and a non-null ``lang``.

    About ``documents_per_language`` rows are sampled per language by hashing ``doc_id`` and ``text``; the priors use
    the counts before sampling. Each of the EM ``passes`` runs one job over the sample's distinct words. If there are
    no labeled rows, the model has no languages.
    """
    spark = labeled_df.sparkSession
    vocabulary = read_vocabulary_file(vocabulary_path, DEFAULT_MODEL)
    ship_library(spark)
    labeled_df = labeled_df.filter("lang IS NOT NULL AND text <> ''").select(
        "lang",
        "text",
        (hash_partition_id(2**53, "doc_id", "text") / 2**53).alias("draw"),
    )
    language_stats = sorted(
        labeled_df.groupBy("lang")
        .agg(F.count("*"), F.min("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    if not language_stats:
        return LanguageModel(vocabulary, (), (), b"")
    languages, doc_counts, min_draws = zip(*language_stats)
    fractions = [
        max(documents_per_language / count, min_draw)
        for count, min_draw in zip(doc_counts, min_draws)
    ]
    language_index = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
    sample = labeled_df.filter(col("draw") <= get(lit(fractions), language_index))

    counts = np.zeros((len(_automaton(vocabulary)), len(languages)))
    with workspace(spark, "words") as work_dir:
        texts = sample.select(
            language_index.alias("language"), sanitized_text().alias("text")
        )
        partial_counts = texts.mapInArrow(
            lambda batches: _count_words(batches, vocabulary),
            "language int, word binary, uses bigint",
        )
        word_counts = materialize(
            partial_counts.groupBy("language", "word").agg(F.sum("uses").alias("uses")),
            work_dir,
        )
        word_counts = word_counts.repartition(
            partition_count(word_counts.count(), _WORDS_PER_TASK), "word"
        )
        for _ in range(passes):
            counts = _expected_counts(
                word_counts, vocabulary, _log_probabilities(counts)
            )
    log_priors = tuple(np.log(np.divide(doc_counts, sum(doc_counts))).tolist())
    return LanguageModel(
        vocabulary, languages, log_priors, _log_probabilities(counts).tobytes()
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its posterior probability.

    Predictions depend only on the text, so duplicate rows get the same result. Null text and text without letters get
    ``und`` with score 0, as does all text if the model has no languages. Ties go to the language that sorts first.
    """
    if not model.languages:
        return documents.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )
    predict_udf = text_udf(
        documents.sparkSession,
        lambda texts: resident(_Scorer, model).predict(texts),
        "lang string, score double",
    )
    predictions = documents.withColumn("lang_pred", predict_udf(sanitized_text()))
    return predictions.withColumns(
        {"score": col("lang_pred.score"), "lang_pred": col("lang_pred.lang")}
    )


class Lattice:
    """Segmentation lattice for a batch of words. Nodes are byte boundaries and edges are piece occurrences."""

    def __init__(self, automaton: ahocorasick.Automaton, words: pa.Array):
        data, offsets = flatten_binary_array(words)
        # Terminate each word with a null byte, which no piece contains, so its last boundary gets its own index.
        joined = np.insert(data, offsets[1:], 0).tobytes().decode("latin-1")
        bounds = offsets + np.arange(len(offsets))
        last_byte, match = (
            np.fromiter(chain.from_iterable(automaton.iter(joined)), np.int64)
            .reshape(-1, 2)
            .T
        )
        self.boundaries = len(joined)
        self.firsts = bounds[:-1]
        self.lasts = bounds[1:] - 1
        self.piece = match >> 8
        self.start = last_byte + 1 - (match & 255)
        self.stop = last_byte + 1
        self.word = np.arange(len(words)).repeat(np.diff(bounds))[last_byte]

    def forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log of the total weight of all paths to each boundary from the start of its word."""
        return self._sum_paths(
            self.start, self.stop, self.stop - self.firsts[self.word], log_weights
        )

    def backward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log of the total weight of all paths from each boundary to the end of its word."""
        return self._sum_paths(
            self.stop, self.start, self.lasts[self.word] - self.start, log_weights
        )

    def _sum_paths(
        self,
        source: np.ndarray,
        target: np.ndarray,
        depth: np.ndarray,
        log_weights: np.ndarray,
    ) -> np.ndarray:
        totals = np.zeros((self.boundaries, *log_weights.shape[1:]))
        order = np.argsort(depth << 32 | target, kind="stable")
        source = source[order]
        starts = runs(target[order])[0]
        unique_targets = target[order[starts]]
        bounds = np.append(starts, len(order))
        # Each iteration sums the incoming edges of all boundaries at the same depth.
        for first, stop in pairwise(
            np.append(runs(depth[order[starts]])[0], len(starts))
        ):
            low, high = bounds[first], bounds[stop]
            path_scores = totals.take(source[low:high], axis=0) + log_weights.take(
                order[low:high], axis=0
            )
            totals[unique_targets[first:stop]] = np.logaddexp.reduceat(
                path_scores, starts[first:stop] - low
            )
        return totals


class _Scorer:
    def __init__(self, model: LanguageModel):
        self._model = model
        self._weights = np.frombuffer(model.log_probabilities).reshape(
            -1, len(model.languages)
        )
        self._memo = WordCache(
            self._score_words, pa.list_(pa.float32(), len(model.languages))
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = _words(texts, self._model.vocabulary)
        results, indices = self._memo(words)
        word_scores = (
            results.flatten()
            .to_numpy()
            .reshape(len(results), len(self._model.languages))
        )
        text_indices = np.arange(len(texts)).repeat(np.diff(word_offsets))
        totals = np.column_stack(
            [
                np.bincount(text_indices, column.take(indices), len(texts))
                for column in word_scores.T
            ]
        )
        totals = totals + self._model.log_priors
        posterior = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = np.array(
            [_LETTER.search(text) is not None for text in texts.to_pylist()]
        )
        labels = pa.array([UNDETERMINED, *self._model.languages]).take(
            (totals.argmax(axis=1) + 1) * has_letter
        )
        return pa.StructArray.from_arrays(
            [labels, pa.array(posterior * has_letter)], ["lang", "score"]
        )

    def _score_words(self, words: pa.Array) -> pa.Array:
        scores = [
            lattice.forward(self._weights[lattice.piece])[lattice.lasts].astype(
                np.float32
            )
            for _, lattice in _iter_lattices(self._model.vocabulary, words)
        ]
        return pa.FixedSizeListArray.from_arrays(
            np.concatenate(scores).ravel(), len(self._model.languages)
        )


def vocabulary_pieces(vocabulary: bytes) -> list[bytes]:
    """Return the pieces that can occur in a lowercased word, plus single bytes as a fallback for any word."""
    pieces = get_normal_pieces(SentencePieceProcessor(model_proto=vocabulary))
    encoded_pieces = {
        piece.encode()
        for piece in pieces
        if piece == piece.lower() and " " not in piece[1:]
    }
    encoded_pieces |= {bytes([byte]) for byte in range(256)}
    return sorted(
        piece
        for piece in encoded_pieces
        if piece.translate(_BYTE_NORMALIZATION_TABLE) == piece
    )


@lru_cache(maxsize=1)
def _automaton(vocabulary: bytes) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton over the pieces decoded as Latin-1. Match values are ``piece_id << 8 | length``."""
    automaton = ahocorasick.Automaton()
    for piece_id, piece in enumerate(vocabulary_pieces(vocabulary)):
        automaton.add_word(piece.decode("latin-1"), piece_id << 8 | len(piece))
    automaton.make_automaton()
    return automaton


@lru_cache(maxsize=1)
def _word_boundary_table(vocabulary: bytes) -> np.ndarray:
    """Build the word boundary lookup table. A space attaches to the next byte unless that is also a space."""
    is_boundary = build_boundary_table(vocabulary_pieces(vocabulary))
    is_boundary[ord(" ")] = np.arange(256) == ord(" ")
    return is_boundary


def _words(texts: pa.Array, vocabulary: bytes) -> tuple[pa.Array, np.ndarray]:
    data, offsets = flatten_binary_array(
        pc.binary_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
    )
    words, word_offsets = split_words(
        _BYTE_NORMALIZATION_TABLE[data], offsets, _word_boundary_table(vocabulary)
    )
    non_space_indices = np.flatnonzero(pc.not_equal(words, b" "))
    return words.take(non_space_indices), np.searchsorted(
        non_space_indices, word_offsets
    )


def _iter_lattices(
    vocabulary: bytes, words: pa.Array
) -> Iterator[tuple[slice, Lattice]]:
    for start, stop in iter_chunk_bounds(
        flatten_binary_array(words)[1], _LATTICE_BYTES
    ):
        yield slice(start, stop), Lattice(_automaton(vocabulary), words[start:stop])


def _count_words(
    batches: Iterator[pa.RecordBatch], vocabulary: bytes
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in text_slices(texts):
                words, counts = (
                    _words(texts[chunk], vocabulary)[0].value_counts().flatten()
                )
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(words)),
                        "word": words,
                        "uses": counts,
                    }
                )


def _expected_counts(
    word_counts: DataFrame, vocabulary: bytes, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute the expected piece counts per language with the forward-backward algorithm (the E-step)."""
    num_cells = log_probabilities.size
    num_languages = log_probabilities.shape[1]

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells)
        for batch in batches:
            for chunk, lattice in _iter_lattices(vocabulary, batch["word"]):
                cell = (
                    lattice.piece * num_languages
                    + batch["language"][chunk].to_numpy()[lattice.word]
                )
                log_weights = log_probabilities.ravel()[cell]
                alpha = lattice.forward(log_weights)
                beta = lattice.backward(log_weights)
                log_posterior = (
                    alpha[lattice.start]
                    + log_weights
                    + beta[lattice.stop]
                    - alpha[lattice.lasts][lattice.word]
                )
                counts += np.bincount(
                    cell,
                    np.exp(log_posterior)
                    * batch["uses"][chunk].to_numpy()[lattice.word],
                    num_cells,
                )
        yield pa.record_batch({"cell": counts.nonzero()[0], "uses": counts[counts > 0]})

    totals = (
        word_counts.mapInArrow(compute_partition_counts, "cell bigint, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), num_cells).reshape(
        -1, num_languages
    )


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    return np.log(counts + SMOOTHING) - np.log((counts + SMOOTHING).sum(axis=0))

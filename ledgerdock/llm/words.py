"""Pre-tokenization and per-word result caching.

A tokenizer never merges certain adjacent bytes, so text can be split at those boundaries and the resulting *words*
processed independently. Most words repeat, and a cache lookup is much cheaper than tokenizing or scoring them again.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerdock.llm.arrays import build_binary_array, flatten_list_array

# Maximum number of cached words per worker, at about 40 bytes each. Does not affect results.
REMEMBERED_WORDS = 1_500_000


def build_boundary_table(pieces: Iterable[bytes]) -> np.ndarray:
    """Build the ``can_split`` table, which forbids splits inside a UTF-8 character or a byte pair in any piece."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in zip(piece, piece[1:])}:
        can_split[pair] = False
    return can_split


def split_words(
    data: np.ndarray, offsets: np.ndarray, can_split: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts wherever ``can_split[byte, next byte]`` is true. Return all words and the per-text word offsets."""
    is_boundary = np.empty(len(data) + 1, bool)
    is_boundary[1:-1] = can_split.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    boundaries = is_boundary.nonzero()[0]
    return build_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class WordCache:
    """Memoize a vectorized function of words, calling it only on cache misses."""

    def __init__(
        self, function: Callable[[pa.Array], pa.Array], return_type: pa.DataType
    ):
        self._function = function
        self._words = pa.array([], pa.binary())
        self._results = pa.array([], return_type)

    def __call__(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the results for the distinct words and each input word's index into those results."""
        encoded = words.dictionary_encode()
        dictionary_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = (dictionary_indices >= 0).nonzero()[0]
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dictionary_indices[hits]] = hits
        misses = (cache_indices < 0).nonzero()[0]
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = encoded.dictionary.take(misses)
            self._results = pa.concat_arrays([self._results, self._function(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        results = self._results.take(cache_indices)
        if len(self._words) > REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._words, self._results = (
                self._words[: REMEMBERED_WORDS // 2],
                self._results[: REMEMBERED_WORDS // 2],
            )
        return results, encoded.indices.to_numpy()


def ids_by_text(
    token_cache: WordCache, words: pa.Array, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and per-text offsets for the output of ``split_words``."""
    results, indices = token_cache(words)
    ids, offsets = flatten_list_array(results.take(indices))
    return ids, offsets[word_offsets]

"""Detect license notices in documents by aligning them with templates using patience diff.

Patience diff anchors on words that occur exactly once in both sequences, keeps the longest subsequence of anchors that
has the same order in both, and recursively aligns the gaps between them. Changed names, comment markers and line
breaks affect only the words they touch.
"""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, lit

from ledgerdock.llm.license_templates import (
    CATEGORIES,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LicenseTemplate,
)
from ledgerdock.llm.workers import sanitized_text, text_udf

# Maximum distance in characters between a license notice and the "All rights reserved" in its copyright line.
MAX_COPYRIGHT_LINE_DISTANCE = 1000

# Match runs of letters and digits, treating a version number such as 2.0 as one word.
_WORD = re.compile(r"[^\W_]+(?:(?<=\d)\.\d+)*")


class Notice(NamedTuple):
    """A template match at character offsets ``[start, stop)``, with the fraction and count of template words aligned."""

    license: str
    category: str
    coverage: float
    words: int
    start: int
    stop: int


_NOTICES_SCHEMA = "array<struct<license: string, category: string, coverage: double, words: int, start: int, stop: int>>"
_NOTICE_TYPE = pa.struct(
    zip(
        Notice._fields,
        [pa.string(), pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.int32()],
    )
)
_SCAN_RESULT_TYPE = pa.struct(
    {"found": pa.list_(_NOTICE_TYPE), "strictest": pa.int32()}
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add all ``notices`` found in ``text``, plus the ``license``, ``category`` and ``coverage`` of the strictest one.

    A match must align all keywords and at least ``min_coverage`` of the template's words, and aligned words must make
    up more than half of the matched span. Case and punctuation are ignored. When notices overlap, the one with the
    most aligned words is kept. See ``find_strictest_index`` for how the document-level license is selected.

    Text that is null, empty or unmatched gets no notices, a null license and category, and coverage 0. Rows are
    scanned independently, so duplicate rows are preserved and empty input returns an empty result.
    """
    templates = tuple(templates)
    for template in templates:
        if template.category not in CATEGORIES or not set() < set(
            template.key_words
        ) <= set(words_of(template.text)):
            raise ValueError(
                f"A template of {template.license} needs a known category and key words from its text"
            )
    return_schema = f"found {_NOTICES_SCHEMA}, strictest int"
    scan_udf = text_udf(
        documents.sparkSession,
        lambda texts: _scan_texts(texts, templates, min_coverage),
        return_schema,
    )
    strictest = get("notices.found", "notices.strictest")
    return documents.withColumn("notices", scan_udf(sanitized_text())).withColumns(
        {
            "notices": col("notices.found"),
            "license": strictest["license"],
            "category": strictest["category"],
            "coverage": coalesce(strictest["coverage"], lit(0.0)),
        }
    )


def patience_alignment(
    text: Sequence[str], template: Sequence[str]
) -> list[tuple[int, int]]:
    """Return the (text index, template index) pairs of aligned words, ascending in both indices."""
    aligned = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        start, stop, template_start, template_stop = gaps.pop()
        template_positions = _unique_word_positions(
            template, template_start, template_stop
        )
        anchors = [
            (pos, template_positions[word])
            for word, pos in _unique_word_positions(text, start, stop).items()
            if word in template_positions
        ]
        if not anchors and start < stop and template_start < template_stop:
            # Without unique words, only equal words at the ends of a gap are safe to align.
            anchors = [
                (i, j)
                for i, j in ((start, template_start), (stop - 1, template_stop - 1))
                if text[i] == template[j]
            ][:1]
        if chain := longest_increasing_subsequence(anchors):
            aligned += chain
            bounds = [(start - 1, template_start - 1), *chain, (stop, template_stop)]
            gaps += [
                (i + 1, next_i, j + 1, next_j)
                for (i, j), (next_i, next_j) in pairwise(bounds)
                if j + 1 < next_j
            ]
    return sorted(aligned)


def longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest subsequence of pairs with increasing second elements, using patience sorting."""
    tails, tail_pairs, predecessors = [], [], {}
    for pair in pairs:
        pile = bisect_left(tails, pair[1])
        predecessors[pair] = tail_pairs[pile - 1] if pile else None
        tails[pile : pile + 1], tail_pairs[pile : pile + 1] = [pair[1]], [pair]
    subsequence = tail_pairs[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]


def find_notices(
    text: str, templates: Sequence[LicenseTemplate], min_coverage: float
) -> list[Notice]:
    """Return the non-overlapping notices in ``text``, ordered by position."""
    lowercase_text = text.lower()
    candidates = [
        template
        for template in templates
        if all(word in lowercase_text for word in template.key_words)
    ]
    matches = list(_WORD.finditer(text)) if candidates else []
    words = [match[0].lower() for match in matches]
    notices = [
        Notice(
            template.license,
            template.category,
            coverage,
            count,
            matches[first].start(),
            matches[last].end(),
        )
        for template in candidates
        for coverage, count, first, last in _find_template_matches(
            words, template, min_coverage
        )
    ]
    selected: list[Notice] = []
    for notice in sorted(
        notices,
        key=lambda notice: (
            -notice.words,
            -notice.coverage,
            notice.stop - notice.start,
        ),
    ):
        index = bisect_left(selected, notice.stop, key=lambda other: other.start)
        if not index or selected[index - 1].stop <= notice.start:
            selected.insert(index, notice)
    return selected


def find_strictest_index(notices: Sequence[Notice]) -> int | None:
    """Return the index of the first notice in the most restrictive category, or None if there are no notices.

    Open licenses often come with a copyright line ending in "All rights reserved", so that phrase is ignored within
    ``MAX_COPYRIGHT_LINE_DISTANCE`` characters of an adjacent license notice.
    """
    copyright_line_indices = {
        index if notice.license == ALL_RIGHTS_RESERVED else index + 1
        for index, (notice, next_notice) in enumerate(pairwise(notices))
        if (notice.license == ALL_RIGHTS_RESERVED)
        != (next_notice.license == ALL_RIGHTS_RESERVED)
        and next_notice.start - notice.stop <= MAX_COPYRIGHT_LINE_DISTANCE
    }
    eligible_indices = (
        index for index in range(len(notices)) if index not in copyright_line_indices
    )
    return max(
        eligible_indices,
        key=lambda index: CATEGORIES.index(notices[index].category),
        default=None,
    )


@lru_cache(maxsize=1024)
def words_of(template_text: str) -> tuple[str, ...]:
    """Tokenize a template into the lowercase words used for matching."""
    return tuple(word.lower() for word in _WORD.findall(template_text))


def _find_template_matches(
    words: list[str], template: LicenseTemplate, min_coverage: float
) -> Iterator[tuple[float, int, int, int]]:
    """Align the template around each occurrence of its first keyword, since common words are not unique in long text."""
    template_words = words_of(template.text)
    first_keyword = template.key_words[0]
    for expected_start in (
        pos - template_words.index(first_keyword)
        for pos, word in enumerate(words)
        if word == first_keyword
    ):
        for padding in (0, len(template_words) // 8 + 1, len(template_words) // 2 + 2):
            start = max(expected_start - padding, 0)
            aligned = patience_alignment(
                words[start : expected_start + len(template_words) + padding],
                template_words,
            )
            coverage = len(aligned) / len(template_words)
            if coverage >= min_coverage and {
                template_words[j] for _, j in aligned
            } >= set(template.key_words):
                first = start + aligned[0][0]
                last = start + aligned[-1][0]
                if 2 * len(aligned) > last - first + 1:
                    yield coverage, len(aligned), first, last


def _unique_word_positions(
    words: Sequence[str], start: int, stop: int
) -> dict[str, int]:
    counts = Counter(words[start:stop])
    return {words[pos]: pos for pos in range(start, stop) if counts[words[pos]] == 1}


def _scan_texts(
    texts: pa.Array, templates: Sequence[LicenseTemplate], min_coverage: float
) -> pa.Array:
    keyword_pattern = "|".join(
        sorted({re.escape(template.key_words[0]) for template in templates})
    )
    keyword_mask = pc.match_substring_regex(
        texts, keyword_pattern, ignore_case=True
    ).to_pylist()
    notices_per_text = [
        find_notices(text.as_py(), templates, min_coverage) if has_keyword else []
        for text, has_keyword in zip(texts, keyword_mask)
    ]
    return pa.array(
        [(notices, find_strictest_index(notices)) for notices in notices_per_text],
        _SCAN_RESULT_TYPE,
    )

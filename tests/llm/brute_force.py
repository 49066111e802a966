"""Brute-force reference implementations that compute expected results for several tests."""

from collections.abc import Callable, Iterable
from itertools import groupby


def components(
    nodes: Iterable[int], has_edge: Callable[[int, int], bool]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    roots, unvisited = {}, sorted(nodes)
    while unvisited:
        component = [unvisited.pop(0)]
        for node in component:
            roots[node] = component[0]
            neighbors = {other for other in unvisited if has_edge(node, other)}
            component += neighbors
            unvisited = [other for other in unvisited if other not in neighbors]
    return roots


def mask_to_ranges(mask: list[bool]) -> list[dict]:
    """Return the half-open range of each maximal run of true values."""
    runs = (
        list(run)
        for is_set, run in groupby(range(len(mask)), mask.__getitem__)
        if is_set
    )
    return [{"start": run[0], "stop": run[-1] + 1} for run in runs]


def repeated_bytes(
    rows: list[tuple[int | None, str | None]], length: int
) -> list[list[bool]]:
    """Return a byte mask per row, flagging ``length``-byte substrings that occur in a document with a smaller id."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_ids.setdefault(text[start : start + length], doc_id)
    masks = [[False] * len(text) for _, text in encoded_docs]
    for (doc_id, text), mask in zip(encoded_docs, masks):
        for start in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + length]] < doc_id
            ):
                mask[start : start + length] = [True] * length
    return masks


def repeated_lines(
    rows: list[tuple[int, str | None]], window_size: int
) -> dict[int, list[bool]]:
    """Return a line mask per document id, flagging previously seen windows of ``window_size`` non-blank lines."""
    seen, masks = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        lines = [line.strip(" \t\r") for line in (text or "").split("\n")]
        non_blank_indices, masks[doc_id] = [
            index for index, line in enumerate(lines) if line
        ], [False] * len(lines)
        for indices in zip(
            *(non_blank_indices[offset:] for offset in range(window_size))
        ):
            if (window := tuple(lines[index] for index in indices)) in seen:
                masks[doc_id][indices[0] : indices[-1] + 1] = [True] * (
                    indices[-1] + 1 - indices[0]
                )
            seen.add(window)
    return masks


def repeated_boilerplate(
    rows: list[tuple[int, str | None]], min_bytes: int, min_documents: int
) -> dict[int, list[bool]]:
    """Return a line mask per document id, flagging repeated lines that reach ``min_bytes`` or ``min_documents``."""
    lines_by_doc = {
        doc_id: [line.strip(" \t\r") for line in (text or "").split("\n")]
        for doc_id, text in rows
    }

    def meets_threshold(line: str) -> bool:
        return (
            len(line.encode()) >= min_bytes
            or sum(line in lines for lines in lines_by_doc.values()) >= min_documents
        )

    return {
        doc_id: [
            is_repeat and meets_threshold(line)
            for line, is_repeat in zip(lines_by_doc[doc_id], mask)
        ]
        for doc_id, mask in repeated_lines(rows, 1).items()
    }

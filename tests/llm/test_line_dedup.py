"""Test line deduplication against a brute-force reference that tracks every window seen."""

import random

import pytest

from ledgerdock.llm import queries
from ledgerdock.llm.line_dedup import (
    BoilerplateThresholds,
    remove_repeated_lines,
    winnow,
)
from tests.llm.brute_force import mask_to_ranges, repeated_boilerplate, repeated_lines
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    document_table,
    documents,
)
from tests.rows import assert_same_rows, collect_rows


def assert_matches_brute_force(
    spark,
    rows: list[tuple],
    window: int,
    boilerplate: BoilerplateThresholds | None = None,
) -> None:
    removal_masks, expected = repeated_lines(rows, window), []
    if boilerplate:
        boilerplate_masks = repeated_boilerplate(
            rows, boilerplate.min_bytes, boilerplate.min_documents
        )
        removal_masks = {
            doc_id: list(map(any, zip(mask, boilerplate_masks[doc_id])))
            for doc_id, mask in removal_masks.items()
        }
    for doc_id, text in rows:
        kept_text = text and "\n".join(
            line
            for line, is_removed in zip(text.split("\n"), removal_masks[doc_id])
            if not is_removed
        )
        removed_runs = mask_to_ranges(removal_masks[doc_id])
        expected.append(
            {
                "doc_id": doc_id,
                "text": text,
                "removed_runs": removed_runs,
                "kept_text": kept_text,
            }
        )
    assert any(row["removed_runs"] for row in expected)
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows), window, boilerplate), expected
    )


def test_removes_entire_duplicate_run_and_keeps_repeats_shorter_than_window(spark):
    rows = [
        (1, "a\nb\nc\nd\ne"),
        (2, "new\n b\r\n\nc\nd\ne\n\nend"),
        (3, "a\nb\nother\nd\ne"),
        (None, "a\nb\nc"),
    ]
    kept_texts = {
        row["doc_id"]: row["kept_text"]
        for row in collect_rows(remove_repeated_lines(documents(spark, rows)))
    }
    assert kept_texts == dict(rows) | {2: "new\n\nend"}


@pytest.mark.parametrize("window", [1, 2, 3, 5])
def test_handles_low_cardinality_lines_with_ties_overlaps_and_duplicate_rows(
    spark, window
):
    rng = random.Random(window)
    texts = [
        "\n".join(rng.choices(["a", "b", "c ", "c", "d", ""], k=rng.randint(0, 25)))
        for _ in range(80)
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, "same\n" * 40], -9))
    assert_matches_brute_force(spark, rows[::-1] + rows[::7], window)


def test_finds_all_runs_with_high_frequency_line_and_long_texts(spark, as_if_large):
    rows = [(n, f"head {n % 40}\nfooter\ntail {n % 40}\nown {n}") for n in range(300)]
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    assert_matches_brute_force(
        spark,
        [
            *rows,
            (300, long_text),
            (301, long_text.replace("line 29990\n", "changed\n")),
        ],
        3,
    )


def test_removes_single_duplicate_line_at_length_or_document_frequency_threshold(
    spark, tmp_path
):
    long_line, short_line = "é" * 25, "x" * 49
    texts = {n: f"own {n}\nfooter\nend {n}" for n in range(19)} | {19: "footer"}
    texts |= {n: f"rare\nown {n}\nrare" for n in range(20, 39)}
    texts |= {40: f"{long_line}\n{short_line}", 41: f"{short_line}\n {long_line}\r"}

    actual = collect_rows(
        queries.repeated_line_runs(
            spark, write_data_folder(tmp_path, documents=document_table(texts.items()))
        )
    )

    expected_changes = {n: f"own {n}\nend {n}" for n in range(1, 19)} | {
        19: "",
        41: short_line,
    }
    assert {row["doc_id"]: row["text"] for row in actual} == texts | expected_changes
    assert all(
        row["n_lines_removed"] == row["n_runs"] == (row["doc_id"] in expected_changes)
        for row in actual
    )


@pytest.mark.parametrize("window, is_large", [(3, False), (4, True)])
def test_removes_boilerplate_inside_adjacent_to_and_outside_runs(
    spark, request, window, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(window)
    choices = [
        ["often", "often ", f"a{n % 5}", f"b{n % 5}", f"long line {n % 30}", ""]
        for n in range(80)
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 25))) for lines in choices]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], -9))
    assert_matches_brute_force(
        spark,
        rows[::-1] + rows[::2],
        window,
        BoilerplateThresholds(min_bytes=9, min_documents=17),
    )


def test_winnowing_has_expected_density_and_plans_use_no_python_udfs(spark):
    docs_df = documents(spark, [(1, "\n".join(map(str, range(4000))))])
    assert winnow(docs_df, 7).count() == pytest.approx(4000 * 2 / 8, rel=0.1)
    for result_df in (
        winnow(docs_df, 3),
        remove_repeated_lines(docs_df),
        remove_repeated_lines(docs_df, boilerplate=BoilerplateThresholds()),
    ):
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))

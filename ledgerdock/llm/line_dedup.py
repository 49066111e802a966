"""Line-level deduplication across a corpus, using only built-in DataFrame functions.

Fingerprints are selected by winnowing, from Schleimer et al., "Winnowing: Local Algorithms for Document
Fingerprinting" (2003): the minimum line hash of each window. Identical windows select the same line, so every
duplicate run at least one window long shares a fingerprint with its first occurrence. Only positions with a duplicate
fingerprint are expanded to full windows, and each window is compared with its first occurrence rather than pairwise.

Boilerplate usually appears as isolated lines, so the surrounding windows are not duplicates. A second pass detects it
with a window size of one, where every line is its own fingerprint.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_min,
    array_position,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    inline,
    isnull,
    lag,
    lead,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgerdock.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    join_document_results,
    workspace,
)
from ledgerdock.operators.keyed import with_group_aggregates
from ledgerdock.operators.lookups import lookup_join
from ledgerdock.sources.storage import materialize


@dataclass(frozen=True)
class BoilerplateThresholds:
    """A repeated line is boilerplate if it has at least ``min_bytes`` or appears in at least ``min_documents``."""

    min_bytes: int = 50
    min_documents: int = 20


def remove_repeated_lines(
    documents: DataFrame,
    min_lines: int = 3,
    boilerplate: BoilerplateThresholds | None = None,
) -> DataFrame:
    """Remove duplicate runs of ``min_lines`` or more lines, keeping the first by ``doc_id`` and line number.

    If ``boilerplate`` is set, also remove all but the first occurrence of each boilerplate line, wherever it appears.
    Both rules are evaluated on the original text, so neither masks a duplicate from the other.

    Adds ``removed_runs``, the maximal removed runs as sorted, zero-based line ranges ``[start, stop)``, and
    ``kept_text``. Lines are split on line feeds and compared by 64-bit hash after trimming spaces, tabs and carriage
    returns. Blank lines neither count towards nor interrupt a run, and are removed only when inside one.

    Null text stays null, and text shorter than ``min_lines`` only has boilerplate removed. Rows with the same id and
    text are treated as one document and get the same result; different texts with the same id are ordered by hash.
    Rows with a null id are excluded from matching. Text length is unlimited, and empty input gives an empty result.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    with workspace(documents.sparkSession, "fingerprints") as temp_dir:
        valid_df = documents.filter("doc_id IS NOT NULL")
        fingerprints = materialize(winnow(valid_df, min_lines), f"{temp_dir}/windows")
        windows = _find_duplicate_windows(
            _find_duplicate_fingerprints(fingerprints), min_lines
        )
        if boilerplate:
            windows = windows.unionByName(
                _find_duplicate_boilerplate(valid_df, boilerplate, temp_dir)
            )
        joined_df = join_document_results(
            documents, _merge_windows(windows), are_rare=True
        )
    kept_text = when(isnull("removed_runs"), col("text")).otherwise(
        _evaluate_once(_split_lines(), _remove_duplicate_runs)
    )
    return joined_df.withColumns(
        {"kept_text": kept_text, "removed_runs": coalesce("removed_runs", array())}
    )


def winnow(documents: DataFrame, window_size: int) -> DataFrame:
    """Return one row per line whose hash is the leftmost minimum of a window of non-blank lines.

    Each row has the document key, the line's hash as ``fingerprint``, and ``around``: the ``hash`` and ``line``
    number of every line in the windows that selected it.
    """

    def select_fingerprints(lines: Column) -> Column:
        def leftmost_min_index(start: Column) -> Column:
            hashes = F.slice(lines, start + 1, window_size)["hash"]
            return (start + array_position(hashes, array_min(hashes)) - 1).cast("int")

        def build_fingerprints(min_indices: Column) -> Column:
            def build_fingerprint(start: Column) -> Column:
                num_windows = size(
                    F.filter(
                        F.slice(min_indices, start + 1, window_size),
                        lambda x: x == min_indices[start],
                    )
                )
                context = F.slice(lines, start + 1, num_windows + window_size - 1)
                return struct(
                    lines[min_indices[start]]["hash"].alias("fingerprint"),
                    context.alias("around"),
                )

            change_points = F.filter(
                starts,
                lambda start: ~min_indices[start].eqNullSafe(
                    get(min_indices, start - 1)
                ),
            )
            return transform(change_points, build_fingerprint)

        starts = sequence(lit(0), size(lines) - window_size)
        return when(
            size(lines) >= window_size,
            _evaluate_once(transform(starts, leftmost_min_index), build_fingerprints),
        )

    def hash_line(line: Column, line_number: Column) -> Column:
        return when(
            line != "", struct(xxhash64(line).alias("hash"), line_number.alias("line"))
        )

    return documents.select(*document_key(), "text").select(
        *DOCUMENT_KEY,
        inline(
            _evaluate_once(
                array_compact(transform(_trimmed_lines(), hash_line)),
                select_fingerprints,
            )
        ),
    )


def _find_duplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return the positions whose fingerprint occurs more than once."""
    position_hash = xxhash64(*DOCUMENT_KEY, col("around")[0]["line"])
    aggs = {"uses": (F.sum, lit(1))}
    return with_group_aggregates(
        fingerprints.distinct(),
        ["fingerprint"],
        position_hash,
        aggs,
        having=col("uses") > 1,
    )


def _find_duplicate_windows(matches: DataFrame, window_size: int) -> DataFrame:
    """Expand each match to its full windows and return all but the first occurrence of each window."""
    windows = matches.selectExpr(
        "*", f"explode(sequence(1, size(around) - {window_size - 1})) AS shift"
    ).selectExpr(
        "fingerprint",
        f"xxhash64(slice(around.hash, shift, {window_size})) AS content",
        "struct(doc_id, text_hash, around[shift - 1].line AS start) AS place",
        f"around[shift + {window_size - 2}].line + 1 AS stop",
    )
    with_first_df = with_group_aggregates(
        windows, ["fingerprint", "content"], col("place"), {"first": (F.min, "place")}
    )
    return with_first_df.filter("first < place").select("place.*", "stop")


def _find_duplicate_boilerplate(
    documents: DataFrame, boilerplate: BoilerplateThresholds, temp_dir: str
) -> DataFrame:
    """Return boilerplate occurrences after the first as one-line windows. The result reads from ``temp_dir``."""
    keyed_df = documents.select(*document_key(), "text")
    exploded_df = keyed_df.select(
        *DOCUMENT_KEY, posexplode(_trimmed_lines()).alias("start", "line")
    )
    hashed_df = exploded_df.filter("line <> ''").select(
        *DOCUMENT_KEY,
        "start",
        xxhash64("line").alias("fingerprint"),
        octet_length("line").alias("bytes"),
    )
    lines = materialize(hashed_df, f"{temp_dir}/lines")
    position = struct(*DOCUMENT_KEY, "start")
    line_stats = (
        lines.groupBy("fingerprint", *DOCUMENT_KEY)
        .agg(
            F.min("start").alias("start"),
            F.min("bytes").alias("bytes"),
            count("*").alias("uses"),
        )
        .groupBy("fingerprint")
        .agg(
            F.min(position).alias("first"),
            F.sum("uses").alias("uses"),
            (
                (F.min("bytes") >= boilerplate.min_bytes)
                | (count("*") >= boilerplate.min_documents)
            ).alias("counts"),
        )
    )
    first_seen_df = materialize(
        line_stats.filter("uses > 1 AND counts").select("fingerprint", "first"),
        f"{temp_dir}/firsts",
    )
    matches = lookup_join(
        lines.drop("bytes"),
        first_seen_df,
        "fingerprint",
        spread_by="doc_id, text_hash, start",
        how="inner",
    )
    return matches.filter(col("first") < position).selectExpr(
        *DOCUMENT_KEY, "start", "start + 1 AS stop"
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows. A nested window takes the enclosing window's end."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    running_max_df = windows.withColumn("stop", F.max("stop").over(window_spec))
    boundaries = running_max_df.select(
        *DOCUMENT_KEY,
        when(lag("stop", 1, -1).over(window_spec) < col("start"), col("start")).alias(
            "start"
        ),
        when(
            lead("start", 1, 2**31 - 1).over(window_spec) > col("stop"), col("stop")
        ).alias("stop"),
    )
    return (
        boundaries.groupBy(*DOCUMENT_KEY)
        .agg(
            *(sort_array(collect_list(name)).alias(name) for name in ("start", "stop"))
        )
        .select(*DOCUMENT_KEY, arrays_zip("start", "stop").alias("removed_runs"))
    )


def _remove_duplicate_runs(lines: Column) -> Column:
    starts = concat(array(lit(0)), "removed_runs.stop")
    stops = concat("removed_runs.start", array(size(lines)))
    retained_runs = zip_with(
        starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
    )
    return array_join(flatten(retained_runs), "\n")


def _split_lines() -> Column:
    return split("text", "\n")


def _trimmed_lines() -> Column:
    return transform(_split_lines(), lambda line: btrim(line, lit(" \t\r")))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``func``. The optimiser could inline a plain column into a per-line lambda."""
    return transform(array(value), lambda x: func(x))[0]

"""Record boundary detection for CSV files that are too large for a single task.

Spark splits a text file into blocks at line breaks, but a break may fall inside a quoted field, so a
block's initial quote state is unknown. Each block is therefore scanned for both initial states, and
one-row block summaries are then used to resolve the actual state. Columns ending in ``_outside`` and
``_inside`` hold the results for starting outside and inside a quoted field.

A line or block either preserves the quote state, toggles it, or resets it to a fixed value. The state at
any point is that of the last reset (or the initial state if there is none), with later toggles applied.

If a file ends inside quotes, its last quote was never closed. That quote's record then ends with its line,
and each later line is a separate record, matching ``split_records`` for files that are read whole.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from ledgerdock.functions.csv_text import ends_in_quotes
from ledgerdock.operators.lookups import lookup_join
from ledgerdock.sources.storage import materialize

# A block id is its offset, zero-padded to this width so that ids sort in order, followed by its file path.
_OFFSET_DIGITS = 20
_IS_BLANK = r"text IN ('', '\r')"
_LINE_STATE_SCHEMA = (
    "block string, line bigint, text string, may_end_block boolean, fragment_outside boolean, fragment_inside boolean, "
    "quoted_outside boolean, quoted_inside boolean, begun_outside bigint, begun_inside bigint, "
    "filled bigint, last_quote bigint"
)


def assemble_records(lines: DataFrame, staging_dir: str) -> DataFrame:
    """Assemble each ``source_file``'s ``record`` strings with a zero-based ``record_no``, skipping empty lines.

    ``lines`` must come directly from a text scan that splits on line feeds. A second scan might produce
    different blocks, so the lines are materialized under ``staging_dir``, which the result reads from.
    Only multiline records need a shuffle.
    """
    line_states = materialize(_scan_quote_states(lines), f"{staging_dir}/lines")
    block_states = materialize(
        _resolve_block_states(line_states), f"{staging_dir}/blocks"
    )
    lines_past_unclosed = "filled_earlier + filled - unclosed_at"
    is_past_unclosed = f"({lines_past_unclosed} + int({_IS_BLANK}) > 0) IS TRUE"
    numbered_lines = lookup_join(
        line_states, block_states, "block", spread_by="line", how="inner"
    ).selectExpr(
        "*",
        f"begun_earlier + IF(starts_quoted, begun_inside, begun_outside) + greatest({lines_past_unclosed}, 0) - 1 AS record_no",
        f"IF(starts_quoted, fragment_inside, fragment_outside) AND NOT {is_past_unclosed} AS is_fragment",
    )
    concatenated_text = expr(
        r"listagg(text, '\n') WITHIN GROUP (ORDER BY block, line) AS text"
    )
    multiline = (
        numbered_lines.filter("is_fragment")
        .groupBy("source_file", "record_no")
        .agg(concatenated_text)
    )
    single_line = numbered_lines.filter(f"NOT is_fragment AND NOT {_IS_BLANK}").select(
        multiline.columns
    )
    record_sql = (
        r"IF(endswith(text, '\r'), left(text, length(text) - 1), text) AS record"
    )
    return single_line.union(
        materialize(multiline, f"{staging_dir}/joined")
    ).selectExpr("* EXCEPT (text)", record_sql)


def _scan_quote_states(lines: DataFrame) -> DataFrame:
    """Compute each line's quote state for both possible initial states of its block.

    ``fragment_*`` flags lines of multiline records, ``quoted_*`` flags lines that end inside quotes, and
    ``begun_*`` is the running count of records started in the block. ``filled`` numbers the block's non-blank
    lines, and ``last_quote`` is the number of the latest one containing a quote.
    Each task reads its lines in order, which avoids the shuffle and sort that a window would need.
    """
    schema = StructType.fromDDL(_LINE_STATE_SCHEMA)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block = None
        for batch in batches:
            for start, end in pairwise(
                [0, *pc.run_end_encode(batch["block"]).run_ends.to_pylist()]
            ):
                chunk = batch[start:end]
                if chunk["block"][0] != current_block:
                    current_block = chunk["block"][0]
                    in_quotes = np.array([[False], [True]])
                    record_offset = 0
                    non_blank_counts = last_quote_line = [0]
                from_outside, from_inside, is_blank = (
                    np.asarray(chunk[name])
                    for name in ("from_outside", "from_inside", "blank")
                )
                indices = np.arange(len(chunk))
                toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
                last_reset = np.maximum.accumulate(
                    np.where(from_outside == from_inside, indices, -1)
                )
                ends_quoted = (
                    np.where(
                        last_reset >= 0,
                        (from_outside ^ toggle_parity)[last_reset],
                        in_quotes,
                    )
                    ^ toggle_parity
                )
                starts_quoted = np.hstack([in_quotes, ends_quoted[:, :-1]])
                record_counts = record_offset + np.cumsum(
                    ~starts_quoted & ~is_blank, axis=1
                )
                in_quotes = ends_quoted[:, -1:]
                record_offset = record_counts[:, -1:]
                non_blank_counts = non_blank_counts[-1] + np.cumsum(~is_blank)
                last_quote_line = np.maximum.accumulate(
                    np.where(chunk["has_quote"], non_blank_counts, last_quote_line[-1])
                )
                state_columns = [
                    indices == indices[-1],
                    *(starts_quoted | ends_quoted),
                    *ends_quoted,
                    *record_counts,
                    non_blank_counts,
                    last_quote_line,
                ]
                yield pa.record_batch(
                    [chunk["block"], chunk["line"], chunk["text"], *state_columns],
                    names=schema.names,
                )

    text = col("value")
    return lines.select(
        expr(
            f"concat(lpad(_metadata.file_block_start, {_OFFSET_DIGITS}, '0'), _metadata.file_path) AS block"
        ),
        monotonically_increasing_id().alias("line"),
        text.alias("text"),
        ends_in_quotes(text, starts_in_quotes=False).alias("from_outside"),
        ends_in_quotes(text, starts_in_quotes=True).alias("from_inside"),
        expr(f"{_IS_BLANK} AS blank"),
        text.contains('"').alias("has_quote"),
    ).mapInArrow(scan_partition, schema)


def _resolve_block_states(line_states: DataFrame) -> DataFrame:
    """Resolve each block's ``source_file``, actual ``starts_quoted`` state, and record and line offsets.

    If a file ends inside quotes, ``unclosed_at`` is the number of the non-blank line containing its last quote.
    """
    file_window = Window.partitionBy("source_file").orderBy("block")
    running_window, preceding_window = (
        file_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    toggle_count = expr("count_if(quoted_outside AND NOT quoted_inside)").over(
        running_window
    )
    reset_state = expr(
        "last(IF(quoted_outside = quoted_inside, quoted_outside <> flipped, NULL), true)"
    ).over(running_window)
    record_offset = expr("sum(IF(starts_quoted, begun_inside, begun_outside))").over(
        preceding_window
    )
    unbounded_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_quote_line = expr("max(filled_earlier + nullif(last_quote, 0))").over(
        unbounded_window
    )
    summary_sql = "struct(quoted_outside, quoted_inside, begun_outside, begun_inside, filled, last_quote)"
    return (
        line_states.filter("may_end_block")
        .groupBy("block")
        .agg(expr(f"max_by({summary_sql}, line) AS last_line"))
        .selectExpr(
            "block",
            f"substr(block, {_OFFSET_DIGITS + 1}) AS source_file",
            "last_line.*",
        )
        .withColumn("flipped", toggle_count % 2 == 1)
        .withColumn("ends_quoted", coalesce(reset_state, lit(False)) != col("flipped"))
        .withColumn(
            "starts_quoted", lag("ends_quoted", default=False).over(file_window)
        )
        .withColumn("begun_earlier", zeroifnull(record_offset))
        .withColumn(
            "filled_earlier", zeroifnull(F.sum("filled").over(preceding_window))
        )
        .withColumn(
            "unclosed_at",
            when(last("ends_quoted").over(unbounded_window), last_quote_line),
        )
        .select(
            "block",
            "source_file",
            "starts_quoted",
            "begun_earlier",
            "filled_earlier",
            "unclosed_at",
        )
    )

"""Brute-force reference implementations of the loads and readers, processing one record at a time in plain Python."""

import csv
import io
import re
from collections.abc import Iterator
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from ledgerdock.functions.values import NULL_MARKERS
from ledgerdock.schemas import DATE, MONEY, TEXT, TRANSACTIONS, Entity
from tests.rows import table_rows


def parse_value(text: str | None, data_type):
    if text is None or text in NULL_MARKERS:
        return None
    if data_type == TEXT:
        return text
    text = text.strip(" ")
    if data_type == MONEY:
        is_number = re.fullmatch(r"[+-]?\d+(\.\d+)?", text, re.ASCII)
        in_range = is_number and Decimal(text).copy_abs() < Decimal("9999999999.995")
        return (
            Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
            if in_range
            else None
        )
    if (
        not re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text, re.ASCII)
        or text[11:13] == "24"
    ):
        return None
    try:
        return (date if data_type == DATE else datetime).fromisoformat(text)
    except ValueError:
        return None


def cast_record(record: dict, entity: Entity) -> dict:
    return {
        field.name: parse_value(record.get(field.name), field.data_type)
        for field in entity.source_fields
    }


def is_valid(record: dict, entity: Entity) -> bool:
    for field in entity.source_fields:
        text = parse_value(record.get(field.name), TEXT)
        if text is None:
            if field.required:
                return False
        elif parse_value(text, field.data_type) is None or len(text) > (
            field.max_length or len(text)
        ):
            return False
    return True


def read_sorted_feed(data_dir: str, table_name: str) -> list[dict]:
    return sorted(
        table_rows(data_dir, table_name),
        key=lambda record: (record["batch_date"], record["record_no"]),
    )


def stored_by_id(data_dir: str) -> dict[str, dict]:
    return {
        row["transaction_id"]: row
        for row in table_rows(data_dir, "stored_transactions")
    }


def get_high_water_mark(
    table: dict[str, dict], upper_bound: datetime = datetime.max
) -> datetime:
    dates = [
        row["transaction_date"]
        for row in table.values()
        if row["transaction_date"] <= upper_bound
    ]
    return max(dates, default=datetime(1970, 1, 1))


def load(
    records: list[dict],
    table: dict[str, dict],
    high_water_mark: datetime,
    run_time: datetime,
) -> list[str]:
    """Apply the incremental load to ``table`` in place and return the metric that each record counts towards."""
    existing_ids, outcomes = set(table), []
    for record in records:
        row = cast_record(record, TRANSACTIONS)
        if record.get("too_many_fields"):
            outcomes.append("rows_malformed")
        elif not is_valid(record, TRANSACTIONS):
            outcomes.append("rows_rejected")
        elif row["transaction_date"] <= high_water_mark:
            outcomes.append("rows_below_mark")
        elif row["transaction_id"] in table:
            outcomes.append(
                "rows_known_id"
                if row["transaction_id"] in existing_ids
                else "rows_repeated"
            )
        else:
            table[row["transaction_id"]] = row | {"loaded_at": run_time}
            outcomes.append("rows_ingested")
    return outcomes


def simulate_daily_loads(
    data_dir: str, table: dict[str, dict], cap_mark: bool
) -> Iterator[dict]:
    """Load the feed into ``table`` day by day and yield each day's metrics."""
    feed = read_sorted_feed(data_dir, "transaction_feed")
    for day in sorted({record["batch_date"] for record in feed}):
        run_time, existing_ids = datetime(day.year, day.month, day.day, 6), set(table)
        high_water_mark = (
            get_high_water_mark(table, run_time)
            if cap_mark
            else get_high_water_mark(table)
        )
        outcomes = load(
            [record for record in feed if record["batch_date"] == day],
            table,
            high_water_mark,
            run_time,
        )
        metrics = (
            "rows_rejected",
            "rows_below_mark",
            "rows_known_id",
            "rows_repeated",
            "rows_ingested",
        )
        yield {
            "batch_date": day,
            "mark": high_water_mark,
            "rows_read": len(outcomes),
            **{metric: outcomes.count(metric) for metric in metrics},
            "future_ingested": sum(
                table[key]["transaction_date"] > run_time
                for key in table.keys() - existing_ids
            ),
            "rows_after": len(table),
        }


def parse_csv(content: str) -> tuple[list[str], list[list[str]]]:
    """Return a CSV file's header and data rows."""
    rows = [
        row
        for row in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        if row
    ]
    return (rows[0], rows[1:]) if rows else ([], [])


def read_landed_records(data_dir: str, entity: Entity) -> Iterator[dict]:
    """Yield the raw records from an entity's files in arrival order."""
    files = sorted(
        table_rows(data_dir, "landed_files"),
        key=lambda file: (file["landed_at"], file["file_id"]),
    )
    for file in (file for file in files if file["entity"] == entity.name):
        header, rows = parse_csv(file["content"])
        for index, fields in enumerate(rows, 1):
            record = dict(reversed(list(zip(header, fields + [None] * len(header)))))
            metadata = {
                "file_id": file["file_id"],
                "record_index": index,
                "too_many_fields": len(fields) > len(header),
            }
            yield {"status": "SETTLED"} | record | metadata

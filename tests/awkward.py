"""Small test tables that consist mostly of edge cases. All values, valid or corrupted, are synthetic.

Values are drawn from short lists, so ties, duplicates and conflicts are common. Keys are skewed, with
one key holding a third of the rows.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import cycle, permutations

from ledgerdock.schemas import ACCOUNTS, TRANSACTIONS
from tests.rows import account_record, transaction_record

ACCOUNT_IDS = [f"ACC{n:07d}" for n in range(40)] + [
    "acc0000001",
    "ACC0000001 ",
    "ACC0000002\n",
    "\uff21",
    "\U0001f600",
]
CATEGORIES = [
    "Groceries",
    "Groceries",
    "Salary",
    "salary",
    "Fares",
    "Flat",
    "Unheard of",
    "NaN",
    "",
    None,
]
MERCHANTS = [
    *[
        "Corner Grocer",
        "corner grocer ",
        "Corner Grocre",
        "Cornr Grocr",
        "Crnr Grcr",
        "Café Ñu",
        "Cafe\u0301 Ñu",
    ],
    *[
        "CAFÉ ÑU",
        "Pay \U0001f600",
        "Pay",
        "Ferry",
        "Berry",
        "Merry",
        "B",
        "",
        " ",
        "NaN",
        None,
    ],
]
TEXTS = [
    *[
        'say "hi"',
        '"',
        '""',
        "a,b",
        "two\nlines",
        "two\r\nlines",
        "cr\r",
        "\n",
        "C:\\dir\\",
        '\\"',
        " padded ",
        "\t",
    ],
    *["#note", "nul\x00", "\ufeffmark", "x" * 12_000, "Null", " NULL", "NaN", "", None],
]
AMOUNT_TEXTS = [
    *[
        "5.5",
        "5.50",
        "1.005",
        "-2.675",
        "-0.0",
        "-0.004",
        "+7",
        " 3.10 ",
        "007.00",
        "9999999999.994",
        "0." + "9" * 60,
    ],
    *[
        "9999999999.995",
        "1" + "0" * 50,
        "1,204.50",
        "1e3",
        ".5",
        "5.",
        "\t5",
        "5\n",
        "\u0663",
        "nan",
        "N/A",
        "",
        None,
    ],
]
TIME_TEXTS = [
    *[
        "2024-10-06 02:30:00",
        "2024-04-07 02:30:00",
        " 2024-10-08 ",
        "2024-02-29",
        "1582-10-10 00:00:00",
        "0001-01-01",
    ],
    *["1969-12-31 23:59:59", "1970-01-01 00:00:00", "1970-01-01 00:00:01"],
    *["2024-10-06 02:45:00", "2024-10-24 06:00:00"],
    *[
        "2023-02-29",
        "0000-01-01",
        "2024-08-01 24:00:00",
        "2024-08-01 10:00:60",
        "2024-08-01T10:00:00",
        "2024-8-1",
    ],
    *["2024-08-01 10:00", "2024-08-01 10:00:00.5", "2024-08-01\n", "NULL", "", None],
]
FUTURE_TEXTS = [
    *["2024-10-28 06:00:01", "2024-11-01 06:00:00", "2024-11-01 06:00:01"],
    *["2999-01-01", "9999-12-31 23:59:59"],
]
STORED_TIMES = [
    *[
        datetime(1, 1, 2),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(2023, 12, 31, 23, 59, 59, 999_999),
    ],
    *[
        datetime(2024, 5, 5),
        datetime(2024, 5, 4, 23, 59, 59, 999_999),
        datetime(2024, 6, 30, 23, 59, 59),
    ],
    *[
        datetime(2024, 7, 1),
        datetime(2024, 4, 7, 2, 30),
        datetime(2024, 10, 6, 2, 30, 0, 250_000),
    ],
]
OPEN_DATES = [
    date(1, 1, 1),
    date(2024, 1, 1),
    date(2024, 3, 1),
    date(2024, 6, 30),
    date(2024, 7, 1),
]
MONEY = [
    Decimal(text)
    for text in (
        "5.50",
        "5.50",
        "10.00",
        "0.50",
        "0.49",
        "0.00",
        "-5.50",
        "90.00",
        "90.01",
    )
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "stored_transactions": [
            _stored_transaction(rng, index) for index in range(900)
        ],
        "stored_accounts": [
            _stored_account(rng, account_id) for account_id in ["", *ACCOUNT_IDS[::2]]
        ],
        "transaction_feed": _generate_feed(
            rng, _transaction_record, 900, days=(23, 24, 25, 28, 29, 31)
        )
        + _status_reports(),
        "account_feed": _generate_feed(
            rng, _account_record, 160, days=(22, 23, 24, 25, 26, 28, 31)
        ),
        "landed_files": _landed_files(rng),
        "ingest_runs": [
            _ingest_run(rng, run_id) for run_id in rng.sample(range(-5, 200), 60)
        ],
        "category_profiles": [
            _profile(
                "Groceries",
                "10.00",
                "20.00",
                0.5,
                ["EFTPOS", None, "EFTPOS"],
                ["Corner Grocer", "Café Ñu", None],
            ),
            _profile(
                "Fares",
                "5.00",
                "1.00",
                0.25,
                [],
                ["Ferry", "Ferry", "Berry", "Corner Grocer", "Q"],
            ),
            _profile("Salary", "90.00", "0.01", 0.25, ["ONLINE"], ["Pay \U0001f600"]),
            _profile("Flat", "1.00", "0.00", 0.0, [None], []),
            _profile("Unused", "1.00", "1.00", 0.1, ["ATM"], [" FERRY"]),
        ],
        "branch_codes": [
            {"bsb": "001-001", "branch_state": "NSW"},
            {"bsb": "009-009", "branch_state": "WA"},
        ],
    }


def _skewed_choice(rng: random.Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_codes(rng: random.Random) -> dict:
    merchant = rng.choice(MERCHANTS)
    channel = _skewed_choice(
        rng, ["EFTPOS", "ATM", "ONLINE", "BPAY", "atm", "NaN", None]
    )
    return {
        "account_id": _skewed_choice(rng, ACCOUNT_IDS),
        "bsb": rng.choice(["001-001", "001-002", "001001", "\u0661\u0661\u0661-001"]),
        "account_number": rng.choice(
            ["0012345678", "12345678", "7", "12345678\n", "\u0661\u0662", "12 34"]
        ),
        "transaction_type": rng.choice(
            ["DEBIT", "DEBIT", "DEBIT", "CREDIT", "debit", "CREDIT "]
        ),
        "merchant_name": merchant,
        "merchant_category": rng.choice(CATEGORIES),
        "merchant_state": rng.choice(
            ["NSW", "WA", "WA ", "nsw", "NaN", "\U0001f600" * 3, None]
        ),
        "description": rng.choice(
            [f"{merchant} - {channel}", f"{merchant} - {channel} ", rng.choice(TEXTS)]
        ),
        "channel": channel,
        "status": rng.choice(["SETTLED", "PENDING", "settled", "NaN", "nan", None]),
    }


def _stored_transaction(rng: random.Random, index: int) -> dict:
    clustered_time = datetime(2024, 3, 1) + timedelta(
        seconds=30 * rng.randrange(8), microseconds=rng.choice([0, 0, 1])
    )
    uniform_time = datetime(2024, 1, 1) + timedelta(hours=rng.randrange(4400))
    timestamp = rng.choice([clustered_time, uniform_time, rng.choice(STORED_TIMES)])
    repeated_purchase = (
        {"merchant_name": "Ferry", "transaction_type": "DEBIT"}
        if index % 4 == 0
        else {}
    )
    return (
        _random_codes(rng)
        | repeated_purchase
        | {
            "transaction_id": _transaction_id(index),
            "transaction_date": timestamp,
            "amount": _skewed_choice(
                rng, [*MONEY, Decimal("9999999999.99"), Decimal("-9999999999.99")]
            ),
            "balance_after": rng.choice([*MONEY, Decimal("-9999999999.99"), None]),
            "loaded_at": rng.choice(
                [
                    None,
                    datetime(2024, 3, 1, 0, 1, 0, 500),
                    datetime(2024, 3, rng.randint(2, 5), 6),
                ]
            ),
        }
    )


def _transaction_id(index: int) -> str:
    id_formats = [
        "{:08x}-0000-4000-8000-00000000000a",
        "T{}",
        "\uff21{}",
        "\U0001f600{}",
        '"{}", ',
    ]
    return id_formats[index % len(id_formats)].format(index)


def _account_details(rng: random.Random) -> dict:
    return {
        "customer_id": rng.choice(
            ["CUS00000001", f"CUS{rng.randrange(900):08d}", f"cus{rng.randrange(900)}"]
        ),
        "bsb": rng.choice(["001-001", "001-002", "001-0"]),
        "account_number": rng.choice(
            ["0012345678", *(f"{rng.randrange(300):010d}" for _ in range(9))]
        ),
        "account_type": rng.choice(
            ["SAVINGS", "TRANSACTION", "TRANSACTION", "transaction"]
        ),
    }


def _stored_account(rng: random.Random, account_id: str) -> dict:
    return _account_details(rng) | {
        "account_id": account_id,
        "open_date": rng.choice(OPEN_DATES),
        "balance": rng.choice([*MONEY, Decimal("9999999999.99")]),
        "credit_limit": rng.choice([None, Decimal("0.00"), Decimal("5.50")]),
        "loaded_at": rng.choice(
            [None, datetime(2024, 7, 1, 6), datetime(2024, 11, 1, 6)]
        ),
    }


def _transaction_record(rng: random.Random, day: int) -> dict:
    recent_time = datetime(2024, 10, day) + timedelta(hours=rng.randrange(-40, 6))
    record = transaction_record(
        _transaction_id(_skewed_choice(rng, range(1300, 800, -1))),
        str(recent_time),
        **_random_codes(rng),
    )
    record |= {
        "amount": rng.choice(AMOUNT_TEXTS[:11]),
        "balance_after": rng.choice([*AMOUNT_TEXTS[:4], None]),
    }
    return _corrupt_record(
        rng,
        record,
        transaction_id=[None, "", "null", "x" * 37, " T1301"],
        account_id=[None, "NA", "A" * 21, "\U0001f600" * 20],
        bsb=["<NA>", "001-001 "],
        transaction_date=TIME_TEXTS + FUTURE_TEXTS * (4 if day >= 28 else 0),
        amount=AMOUNT_TEXTS,
        transaction_type=[None, "None", "D" * 21],
        merchant_state=["NULL", "NSW "],
        balance_after=AMOUNT_TEXTS,
    )


def _account_record(rng: random.Random, day: int) -> dict:
    record = account_record(
        _skewed_choice(rng, ACCOUNT_IDS),
        rng.choice(AMOUNT_TEXTS[:4]),
        **_account_details(rng),
    )
    return _corrupt_record(
        rng,
        record,
        account_id=[None, "A" * 21],
        customer_id=["n/a"],
        open_date=TIME_TEXTS,
        balance=AMOUNT_TEXTS,
        credit_limit=AMOUNT_TEXTS,
    )


def _corrupt_record(rng: random.Random, record: dict, **replacements: list) -> dict:
    overrides = {
        name: rng.choice(values)
        for name, values in replacements.items()
        if rng.random() < len(values) / 150
    }
    return record | overrides


def _generate_feed(
    rng: random.Random, make_record, size: int, days: tuple[int, ...]
) -> list[dict]:
    """Generate a feed with record numbers unrelated to the day. Some days are sparse; one has only an invalid record."""
    batch_days = rng.choices(
        days, weights=[1 if day in (25, 26, 31) else 15 for day in days], k=size
    )
    record_numbers = rng.sample(range(-1000, 10**12), size - 1) + [-(10**6)]
    feed = [
        {"record_no": n, "batch_date": date(2024, 10, day), **make_record(rng, day)}
        for n, day in zip(record_numbers, batch_days)
    ]
    duplicates = [
        record | {"record_no": 10**12 + index}
        for index, record in enumerate(feed[: size // 30])
    ]
    return [*feed, *duplicates, {"record_no": 2**62, "batch_date": date(2024, 10, 27)}]


def _status_reports() -> list[dict]:
    """Return records that resend stored transaction ids three times each, covering every permutation of statuses."""
    status_orders = permutations(["SETTLED", "DECLINED", "PENDING"])
    updates = [
        (index, status)
        for index, statuses in zip(range(60), cycle(status_orders))
        for status in statuses
    ]
    return [
        transaction_record(
            _transaction_id(index),
            status=status,
            record_no=2**61 + n,
            batch_date=date(2024, 10, 24),
        )
        for n, (index, status) in enumerate(updates)
    ]


def _landed_files(rng: random.Random) -> list[dict]:
    contents = [
        (entity.name, _csv_file(rng, entity))
        for entity in rng.choices([TRANSACTIONS, ACCOUNTS], [3, 1], k=50)
    ]
    contents += [
        (name, text)
        for name in ("transactions", "accounts", "Accounts")
        for text in ("", "\ufeff", "\r\n\n")
    ]
    contents += [contents[0]] * 20 + [("transactions", ""), ("cards", contents[0][1])]
    return [
        {
            "file_id": file_id,
            "file_name": rng.choice(["a.csv", "../b.csv", "_c d%20.gz", ""]),
            "entity": entity,
            "landed_at": datetime(2024, 10, 6, 2, 30, 0, rng.choice([0, 5, 500_000])),
            "content": content,
        }
        for file_id, (entity, content) in zip(
            rng.sample(range(-120, 120), len(contents)), contents
        )
    ]


def _csv_file(rng: random.Random, entity) -> str:
    header = list(entity.source_columns)
    if rng.random() < 0.3:
        rng.shuffle(header)
    if rng.random() < 0.3:
        header.remove(rng.choice([entity.source_columns[-1], *header]))
    if rng.random() < 0.3:
        header.insert(
            rng.randrange(len(header)),
            rng.choice(["note", "", " bsb", "BSB", "bsb", 'odd,\n"name"']),
        )
    rows = [header]
    for _ in range(rng.choice([0, 3, 25])):
        record = (_transaction_record if entity is TRANSACTIONS else _account_record)(
            rng, 28
        )
        fields = [record.pop(name, "extra") or "" for name in header]
        rows.append(
            rng.choice([fields] * 8 + [fields[:-1], fields[:2], [*fields, ""], [" "]])
        )

    def format_field(field: str) -> str:
        needs_quotes = rng.random() < 0.1 or any(char in field for char in ',"\r\n')
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    text = "".join(
        rng.choice(["\n", "\r\n", "\n\r\n"]) + ",".join(map(format_field, row))
        for row in rows
    )
    return (
        rng.choice(["", "\ufeff"])
        + rng.choice([text, text.lstrip("\r\n")])
        + rng.choice(["", "\n", "\r\n"])
    )


def _ingest_run(rng: random.Random, run_id: int) -> dict:
    return {
        "run_id": run_id,
        "dag_id": rng.choice(["daily_ingest", None]),
        "run_date": date(2024, 3, rng.choice([2, 3, 3, 9, 20, 21])),
        "rows_ingested": rng.choice([None, 0, 70, 3]),
        "status": rng.choice(["SUCCESS", None]),
        "started_at": rng.choice([None, datetime(2024, 3, 2, 6)]),
        "quality_issues": rng.choice(
            [
                *[None, "", "checked by hand"],
                *[
                    "Negative amounts: 7 rows\nDuplicate transaction_ids: 2",
                    "Negative amounts: many",
                ],
            ]
        ),
    }


def _profile(
    category: str,
    mean: str,
    std_dev: str,
    frequency: float,
    channels: list,
    merchants: list,
) -> dict:
    return {
        "merchant_category": category,
        "avg_amount": Decimal(mean),
        "std_dev": Decimal(std_dev),
        "frequency": frequency,
        "channels": channels,
        "merchants": merchants,
    }

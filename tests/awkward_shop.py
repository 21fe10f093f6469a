"""A small synthetic retail dataset in which nearly every row is an edge case.

Values are drawn from short lists, so ties, duplicates and nulls are common. Timestamps lie on a
grid to produce gaps of exactly 30 minutes, 24 hours and 30 days, and gaps a microsecond longer.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from tillbook.schema import ORDER_COLUMNS

CUSTOMERS = [f"c{i}" for i in range(24)]
COLUMN_VALUES = {
    "customer_id": ["reseller"] * 14 + CUSTOMERS + [None, None, "", "C1"],
    "customer_name": [
        "Ada",
        "Ada",
        "ADA",
        'Bo "B", Jr',
        "Ａ",
        "\U0001f600",
        " ",
        "",
        None,
    ]
    + ["Unknown Customer"],
    "city": ["Northam", "northam", "Zürn", "Zürn", "Oak", "Elm", " ", "", None]
    + ["Unknown City"],
    "category": ["Books"] * 4 + ["Books ", "007", "a/b: 5% 'c' 本", "", None],
    "product_name": [
        "Atlas",
        "Atlas",
        "ATLAS",
        "Mug, 2",
        "Pen",
        "Rake",
        "Soap",
        "",
        None,
    ],
    "unit_price": ["10"] * 6
    + ["2.675", "0.004", "19.99", "100", "1999", "0", "-5", None],
    "quantity": [1] * 8 + [2, 2, 3, 150, 0, -1, None],
    "discount_percent": ["0"] * 4
    + ["0.1", "0.100001", "0.25", "0.5", "1", "10", "-0.05", None],
    "payment_method": ["Bank Card", "Bank Card", "BANK_CARD", "Cash", "", None],
    "order_status": ["COMPLETED"] * 7
    + ["PENDING"] * 3
    + ["RETURNED", "CANCELLED", "completed", None],
}
# Includes the Unix epoch, a leap day, dates 30 days apart, and an hour skipped by DST.
HISTORY_HOURS = ["1970-01-01 00", "2024-01-30 23", "2024-02-29 23", "2024-03-07 18"]
HISTORY_HOURS += ["2024-03-10 02", "2024-06-15 12", "2024-09-30 23"]
MALFORMED_VALUES = {
    "unit_price": ["n/a", "$5.0", "1,349.00", "5.", ".5", "+5", "1" * 13],
    "quantity": ["two", "1.5", "4000000000", "-2147483648", "007"],
    "discount_percent": ["10%", "0,1"],
    "order_timestamp": [
        "2024-01-02T03:04:05",
        "2024-01-02",
        "2024-02-30 00:00:00",
        "now",
    ],
}


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)

    def add_jitter(timestamp: datetime) -> datetime:
        minutes = rng.choice([0, 0, 30, 60, 90])
        micros = rng.choice([0, 0, 0, 1])
        return timestamp + timedelta(minutes=minutes, microseconds=micros)

    def sample_historical_time() -> datetime:
        return add_jitter(datetime.fromisoformat(rng.choice(HISTORY_HOURS)))

    def sample_recent_time() -> datetime:
        return add_jitter(
            datetime(2025, 1, rng.choice([1, 2, 4]), rng.choice([0, 11, 22]))
        )

    def make_order(timestamp: datetime, id_count: int) -> dict:
        return {
            "order_id": rng.choice(
                [f"o{rng.randrange(id_count)}"] * 16 + ["hot", "", None]
            ),
            **{name: rng.choice(options) for name, options in COLUMN_VALUES.items()},
            "order_timestamp": rng.choice([timestamp] * 12 + [None]),
        }

    def make_received_order(**metadata) -> dict:
        received_at = sample_recent_time()
        lateness = timedelta(hours=rng.choice([0] * 6 + [24, 24, 25, -9000]))
        return {
            "received_at": received_at,
            **metadata,
            **make_order(received_at - lateness, 90),
        }

    history = [make_order(sample_historical_time(), 500) for _ in range(600)]
    sale = {**history[0], "order_id": "copied", "unit_price": "1", "quantity": 1}
    history += (
        history[:40]
        + [{**sale, "order_status": "COMPLETED", "customer_name": "Ada"}] * 150
    )
    restated = [
        row for row in history if str(row["order_timestamp"]).startswith("2024-03-07")
    ]
    restated = (
        restated[8:] + [{**row, "quantity": 2} for row in restated[:4]] + restated[-2:]
    )
    restated += [{**row, "order_id": "new"} for row in restated[:3]]
    updates = [
        make_received_order(update_id=i, updated_at=sample_recent_time())
        for i in range(200)
    ]
    return {
        "raw_transactions": history,
        "restated_orders": restated,
        "daily_orders": [make_received_order(arrival_id=i) for i in range(400)],
        "order_updates": updates + updates[:15],
        "export_lines": _generate_export_lines(history, rng),
        "customer_accounts": _generate_accounts(rng),
        "product_catalog": [
            {"category": category, "product_name": name, "list_price": price}
            for category in ("Books", "007", "")
            for name, price in [("Atlas", "10"), ("Pen", None), ("Never sold", "5")]
        ],
    }


def _generate_accounts(rng: random.Random) -> list[dict]:
    chain = dict(zip(CUSTOMERS[:11], CUSTOMERS[1:12]))
    cycle_with_tail = {"c12": "c13", "c13": "c14", "c14": "c15", "c15": "c13"}
    merges = {
        **chain,
        **cycle_with_tail,
        "c16": "c16",
        "c17": "gone",
        "c18": "c17",
        "": "c3",
    }
    return [
        {
            "customer_id": customer_id,
            "customer_name": rng.choice(COLUMN_VALUES["customer_name"]),
            "home_city": rng.choice(["Oak", "", None]),
            "segment": rng.choice(["member", "student", None]),
            "signup_date": rng.choice([date(2020, 1, 1), date(2024, 2, 29), None]),
            "merged_into": merges.get(customer_id),
            "erasure_requested_on": rng.choice([None, None, None, date(2024, 5, 5)]),
        }
        for customer_id in [*CUSTOMERS[:21], "reseller", "", "never ordered"]
    ]


def _generate_export_lines(orders: list[dict], rng: random.Random) -> list[dict]:
    """CSV files whose headers and cells are spoiled on purpose."""
    header = ",".join(ORDER_COLUMNS)

    def make_csv_line(row: dict) -> str:
        timestamp = row["order_timestamp"]
        fields = {
            **row,
            "order_timestamp": timestamp and timestamp.replace(microsecond=0),
        }
        for name, malformed in MALFORMED_VALUES.items():
            fields[name] = rng.choice([fields[name]] * 9 + [rng.choice(malformed)])
        field_values = [fields[name] for name in ORDER_COLUMNS] + ["extra"]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        field_count = rng.choice([12] * 12 + [2, 9, 11, 13])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            field_values[:field_count]
        )
        return rng.choice(
            [buffer.getvalue()] * 20 + ["", "   ", header, ",,,,,,,,,,,", "#,\\"]
        )

    headers = [
        header,
        header.upper(),
        "﻿" + header,
        '"' + header.replace(",", '","') + '"',
        header.replace("customer_name,city", "city,customer_name"),
        header.replace("city", " city") + ',"a,""b""",,city,city',
        "",
    ]
    files = [
        [header_line, *map(make_csv_line, rng.sample(orders, 70))]
        for header_line in headers
    ] + [[header]]
    return [
        {"file_id": file_id, "line_no": 5 + 3 * index, "line_text": text}
        for file_id, lines in enumerate(files, start=-2)
        for index, text in enumerate(lines)
    ][::-1]

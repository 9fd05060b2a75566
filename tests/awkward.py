"""Synthetic edge-case tables with deliberately corrupted values.

The tables have low key cardinality and many rows on rule boundaries, so that ties, duplicates,
nulls, versions that move between keys and conflicting cribs all occur in combination.
"""

import random
from datetime import date, datetime, time, timedelta

from tests.building import TEMPLATE, alarm, at, issue, make_records, tenant

# Covers a month boundary and a weekend on which DST starts in the test session's time zone.
DAYS = [
    date(2024, 2, 29),
    date(2024, 3, 1),
    *(date(2024, 3, day) for day in range(9, 14)),
]

_LARGE_CRIB_NUMBER = 123_456_789_012_345_678
_TIMES_OF_DAY = [
    "00:00",
    "02:30",
    "08:00",
    "18:00",
    "21:59:59.999999",
    "22:00",
    "23:59:59",
]
_OFFSET_SECONDS = [0, 0, 0, 0.5, 60, 60.000001, 120, 300, 300.000001, 1799.999999, 1800]
_EMPLOYEES = ["E1"] * 6 + [
    "E2",
    "E2",
    "E 2",
    "e1",
    "E1 ",
    "É3",
    "",
    "E4",
    "E5",
    "E6",
    "E7",
    "E8",
]
_BINS = ["1-A"] * 5 + [
    "1-a",
    "2-A",
    "2-A",
    "3",
    "07-B",
    "9-Z",
    "40-A",
    "X-1",
    f"{_LARGE_CRIB_NUMBER}-A",
]
_ITEMS = ["GL 1", "GL1", "GL1", "MK2", "MK2", "\U0001f9e4", "ＧL"] * 3 + [
    "gl1",
    "ZZ",
    None,
]
_CORRUPTIONS = [
    lambda text: text + " ",
    lambda text: text + "\n",
    lambda text: " " + text,
    lambda text: text.lower(),
    lambda text: text.replace("detected", "detected:"),
    lambda text: text.replace(" by ", "  by "),
    lambda text: text.replace(" at ", "\r\nat " + "x9 " * 500),
    lambda text: text[:16],
    lambda text: text[:45] + " 1-A",
    lambda text: text[:45] + " E1 at 1234567890123456789-A",
    lambda text: text[:45] + " E1 at ١-A",
    lambda text: "",
    lambda text: None,
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    low_activity_crib_issues = [
        issue(4000, "2024-02-29 08:00", crib_bin="60-A"),
        issue(
            4001,
            "2024-03-10 08:00",
            crib_bin="60-A",
            received_ts=at("2024-03-12 22:00"),
        ),
    ]
    return {
        "crib_transactions": [
            *_generate_transactions(rng, 900),
            *low_activity_crib_issues,
        ],
        "event_log": _generate_event_log(rng, 450),
        "employees": make_records(
            "employees",
            ("E1", "CC 1", "Welder"),
            ("E1", "CC 1", None),
            ("E1", None, "Zinc plater"),
            ("E2", "None", "N one"),
            ("E 2", ' a,"b"\r\n\\ ', ""),
            ("É3", "\U0001f527", "x"),
            ("É3", "Ａ", "y"),
            ("", None, None),
            *((f"E{number}", "CC 2", "Welder") for number in (4, 4, 5, 6, 7)),
        ),
        "inventory": [{"item": item} for item in _ITEMS[:7]],
        "stations": make_records(
            "stations",
            ("1-A", 1, " A 1"),
            ("1-A", None, "Z"),
            ("2-A", 3, None),
            ("2-A", 3, None),
            ("3", 3, ""),
            ("07-B", 7, "B"),
            ("40-A", None, "A"),
            ("X-1", 2, "1"),
            (f"{_LARGE_CRIB_NUMBER}-A", _LARGE_CRIB_NUMBER, "A"),
        ),
        "tenants": [
            tenant(1, "1-2", tenant_name="<day>x</day> & $1\\ 100%s"),
            tenant(2, " 02 - 7 ", tenant_name=None, emails=None),
            tenant(
                3,
                "1",
                tenant_name=' "Gate",\r\nB ',
                emails=" a@x.example,,a@x.example,",
            ),
            tenant(4, "1-1", tenant_name="", emails=""),
            tenant(5, "9", inactive=None),
            tenant(6, "100-999999999999999999", inactive=1),
            tenant(7, "3-1"),
            tenant(8, "40\n"),
            tenant(9, None),
            tenant(10, "1-2-3"),
            tenant(11, "50-700"),
        ],
        "report_runs": make_records(
            "report_runs",
            (5, at("2024-03-02 06:30")),
            (4, at("2024-03-11 00:00")),
            (3, at("2024-03-12 08:00")),
            (2, at("2024-03-12 08:00")),
            (-1, at("2024-03-12 22:00")),
            (7, at("2024-03-14 06:30")),
        ),
        "mail_templates": make_records(
            "mail_templates", ("daily", TEMPLATE), ("draft", None)
        ),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    start = datetime.combine(
        rng.choice(DAYS), time.fromisoformat(rng.choice(_TIMES_OF_DAY))
    )
    return start + timedelta(seconds=rng.choice(_OFFSET_SECONDS))


def _maybe_corrupt_timestamp(
    rng: random.Random, timestamp: datetime
) -> datetime | None:
    invalid_values = [
        None,
        at("2000-01-01"),
        at("1969-12-31 23:59:59.5"),
        datetime.min,
        datetime.max,
    ]
    return rng.choice([timestamp] * 50 + invalid_values)


def _random_received_ts(rng: random.Random, timestamp: datetime) -> datetime:
    return timestamp + timedelta(hours=rng.choice([0, 0, 0, 1, 48, 100, -30]))


def _generate_transactions(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for trans_number in [*range(-3, count), 2**40, 2**63 - 1]:
        row = {"trans_number": trans_number, **_version(rng, count)}
        rows += [row] * rng.choice([1, 1, 1, 3])
        while rng.random() < 0.25:
            updates = dict(rng.sample(sorted(_version(rng, count).items()), 3))
            next_received_ts = row["received_ts"] + timedelta(
                hours=rng.choice([1e-9, 5, 24, 72])
            )
            row = {**row, **updates, "received_ts": next_received_ts}
            rows.append(row)
    rng.shuffle(rows)
    return rows


def _version(rng: random.Random, count: int) -> dict:
    timestamp = _random_timestamp(rng)
    crib_bin = rng.choice(_BINS)
    crib_prefix = crib_bin.partition("-")[0]
    return {
        "crib": rng.choice(
            [int(crib_prefix) if crib_prefix.isdigit() else 2] * 8 + [None, 1, 3, -1]
        ),
        "crib_bin": rng.choice([crib_bin] * 30 + [None, f"{crib_bin} "]),
        "item": rng.choice(_ITEMS),
        "issued_to": rng.choice([*_EMPLOYEES, None]),
        "trans_ts": _maybe_corrupt_timestamp(rng, timestamp),
        "quantity": rng.choice(
            [1] * 30 + [2, 3, -1, 0, None] * 4 + [-(2**31), 2**31 - 1]
        ),
        "trans_type": rng.choice(
            ["ISSUE"] * 20 + ["CANCL"] * 4 + ["REFILL", "issue ", None]
        ),
        "status": rng.choice([None] * 10 + ["X", "", "None"]),
        "bin_qty": rng.choice([3, 2, 1, 0, 0, -1, None, -(2**31)]),
        "related_key": rng.choice(
            [None, 1, *(rng.randrange(count + 50) for _ in range(3))]
        ),
        "received_ts": _random_received_ts(rng, timestamp),
    }


def _generate_event_log(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        timestamp = _random_timestamp(rng)
        row = alarm(
            timestamp,
            rng.choice(_EMPLOYEES),
            rng.choice(_BINS),
            event_ts=_maybe_corrupt_timestamp(rng, timestamp),
            log_key=rng.choice([None] * 20 + [0]),
            program_name=rng.choice(
                ["dispenser"] * 20 + ["Dispenser ", "uplink", None]
            ),
            received_ts=_random_received_ts(rng, timestamp),
        )
        if rng.random() < 0.15:
            row["message"] = rng.choice(_CORRUPTIONS)(row["message"])
        rows += [row] * rng.choice([1, 1, 1, 1, 2])
    return rows

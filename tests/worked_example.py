"""Synthetic test data for a single day that exercises each matching rule once."""

from datetime import date

from tests.building import (
    TEMPLATE,
    alarm,
    at,
    cancellation,
    issue,
    log_row,
    make_records,
    tenant,
)

DAY = date(2024, 3, 10)

TABLES = {
    "tenants": [
        tenant(
            1, "10-11", tenant_name="Alpha & Co", emails="a@example.com,b@example.com"
        ),
        tenant(2, "20"),
        tenant(3, "30", inactive=1),
        # Has no activity.
        tenant(4, "40-41"),
        # Crib range overlaps tenant 1.
        tenant(5, "11"),
        tenant(6, "50"),
        tenant(7, "12-10"),
    ],
    "employees": make_records(
        "employees",
        ("E1", "CC 10", "Line Lead"),
        ("E2", "CC 20", "Welder"),
        ("E3", None, None),
        ("E4", "None", "Fitter"),
        ("E5", "CC 50", None),
        ("E6", "CC 60", "Painter"),
        ("E7", "CC 70", "Loader"),
        ("E8", "CC 80", "Packer"),
    ),
    "inventory": make_records("inventory", ("GL 01",), ("MK02",)),
    "stations": [
        {"crib_bin": f"{crib}-{bin_id}", "crib": crib, "bin": bin_id}
        for crib, bin_id in [
            (10, "1"),
            (10, "2"),
            (11, "1"),
            (20, "1"),
            (30, "1"),
            (50, "1"),
        ]
    ],
    "report_runs": make_records("report_runs", (1, at("2024-03-12 06:30"))),
    "mail_templates": make_records("mail_templates", ("daily", TEMPLATE)),
    "event_log": [
        alarm("2024-03-10 08:00:05", "E1", "10-1"),
        alarm("2024-03-10 08:05:05", "E1", "10-1"),
        alarm("2024-03-10 09:00:05", "E2", "10-1"),
        alarm("2024-03-10 00:00:00", "E3", "10-2"),
        alarm("2024-03-10 10:00:05", "E4", "10-2"),
        alarm("2024-03-10 10:00:05", "E4", "10-2"),
        alarm("2024-03-10 10:01:00", "E4", "10-2"),
        alarm("2024-03-10 11:00:00", "E5", "11-1"),
        alarm("2024-03-10 13:00:00", "E7", "50-1"),
        # Has no matching issue transaction.
        alarm("2024-03-10 14:00:00", "E8", "10-1"),
        # Excluded from every tenant's alarm count for the report date.
        alarm("2024-03-10 15:00:00", "E1", "10-1", log_key=7),
        alarm("2024-03-10 15:01:00", "E1", "10-1", program_name="other"),
        alarm("2024-03-10 15:02:00", "E1", "30-1"),
        alarm("2024-03-11 00:00:00", "E1", "10-1"),
        log_row("2024-03-10 15:03:00", "Door opened"),
        # Malformed alarms that cannot be parsed.
        log_row("2024-03-10 15:04:00", "No Drop detected"),
        alarm("2024-03-10 15:05:00", "E1", "X-1"),
    ],
    "crib_transactions": [
        # Two alarms and three candidate issues.
        issue(101, "2024-03-10 08:00", "E1", "10-1", item="GL 01"),
        issue(102, "2024-03-10 08:05", "E1", "10-1", item="GL 01", quantity=2),
        issue(103, "2024-03-10 08:10", "E1", "10-1", item="GL 01"),
        # Cancelled on the same day.
        issue(201, "2024-03-10 09:00", "E2", "10-1", status="X"),
        cancellation(202, "2024-03-10 09:30", "E2", "10-1"),
        # Just before the lookback window, and exactly on its lower bound.
        issue(301, "2024-03-09 21:59:59", "E3", "10-2"),
        issue(302, "2024-03-09 22:00:00", "E3", "10-2", quantity=4),
        # Three alarms and one same-day issue; the remaining alarms do not fall back to the lookback window.
        issue(401, "2024-03-09 23:00", "E4", "10-2"),
        issue(402, "2024-03-10 10:00", "E4", "10-2"),
        # Cancelled on the next day.
        cancellation(501, "2024-03-11 07:00", "E5", "11-1", quantity=-3),
        # A cancellation with no alarm, then issues at and just after the 23:59:59 boundary.
        cancellation(601, "2024-03-10 12:00", "E6", "20-1", quantity=-2, status="X"),
        issue(602, "2024-03-10 23:59:59", "E6", "20-1", quantity=5),
        issue(603, "2024-03-10 23:59:59.5", "E6", "20-1", quantity=7),
        # More cancellations than alarms.
        cancellation(701, "2024-03-10 13:10", "E7", "50-1"),
        cancellation(702, "2024-03-10 13:20", "E7", "50-1"),
        # Excluded from all reports.
        issue(801, "2024-03-10 07:00", "E99", "10-1"),
        issue(802, "2024-03-10 07:01", "E1", "10-1", item="ZZ99"),
        issue(803, "2024-03-10 07:02", "E1", "10-9"),
        issue(804, "2024-03-10 07:03", "E1", "10-1", trans_type="COUNT"),
        issue(805, "2024-03-10 07:04", "E1", "30-1"),
    ],
}

"""A small hand-written model whose expected results are worked out by hand.

Names, dates and counts are made up for the tests; they cover branches the
generated tables rarely reach (a NULL risk score, blank names, a due date
before installation, an unknown technician, an orphaned item).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fieldcheck.model import Model
from fieldcheck.schema import TABLES


def d(s: str | None):
    return None if s is None else dt.date.fromisoformat(s)


def ts(s: str):
    return dt.datetime.fromisoformat(s)


def frames(spark, rows: dict[str, list[tuple]]) -> Model:
    tables = {name: spark.createDataFrame(rows.get(name, []), TABLES[name].struct) for name in TABLES}
    return Model(**tables)


def fixture_rows() -> dict[str, list[tuple]]:
    return {
        "customers": [
            (1, "Acme", "Mining", "North", "Annual"),
            (2, "Acme", "Mining", "South", "Annual"),
            (3, "Birch", "Retail", "North", "Per-Visit"),
            (4, "", "Retail", "North", "Annual"),
            (5, "  ", "Retail", "South", "Multi-Year"),
            (6, "Cedar", "Retail", "South", "Annual"),
        ],
        "sites": [
            (10, 1, "Acme - East Site", "P1"),
            (11, 1, "Acme - West Site", "P2"),
            (20, 2, "Acme - North Site", "P3"),
            (30, 3, "Birch - Main Site", "P4"),
            (40, 4, " - Yard Site", "P5"),
            (60, 6, "Cedar - Dock Site", None),
        ],
        "equipment": [
            (100, 10, "Extinguisher", d("2020-01-01"), d("2025-06-29"), d("2026-06-29"), "Overdue"),
            (101, 10, "Extinguisher", d("2020-01-01"), d("2025-06-30"), d("2026-06-30"), "Compliant"),
            (102, 11, "Alarm", d("2023-06-30"), None, d("2024-06-29"), "Overdue"),
            (103, 20, "Sprinkler", d("2021-03-01"), d("2026-01-15"), d("2027-01-15"), "Compliant"),
            (104, 40, "Alarm", d("2025-05-01"), d("2024-01-01"), d("2024-12-31"), "Overdue"),
            (105, 999, "Hose", d("2022-01-01"), d("2025-01-01"), d("2026-01-01"), "Overdue"),
            (106, 60, "Hose", d("2022-01-01"), d("2026-02-01"), d("2027-02-01"), "Compliant"),
        ],
        "technicians": [
            (1, "Tech One", "North", "Level 1", d("2019-01-01")),
            (2, "Tech Two", "South", "Level 2", d("2019-01-01")),
            (3, "Tech Three", "North", "Master Technician", d("2019-01-01")),
        ],
        "inspections": [
            (1, 100, 1, d("2025-06-29"), "Fail", 3, "note", ts("2025-06-29 10:00:00")),
            (2, 100, 1, d("2025-06-29"), "Fail", 3, "note", ts("2025-06-30 10:00:00")),
            (3, 100, 1, d("2025-06-29"), "Fail", 1, "note", ts("2025-07-01 10:00:00")),
            (4, 101, 2, d("2025-06-30"), "Pass", 0, None, ts("2025-06-30 11:00:00")),
            (5, 105, 2, d("2025-01-01"), "Pass with Deficiency", 1, "note", ts("2025-01-02 09:00:00")),
            (6, 103, 9, d("2026-01-15"), "Pass", 0, None, ts("2026-01-15 12:00:00")),
        ],
        "incidents": [
            (1, 10, d("2024-12-30"), "Fire", "High", None, ts("2024-12-30 08:00:00")),
            (2, 11, d("2024-12-01"), "Fire", "High", "cause", ts("2024-12-02 08:00:00")),
            (3, 30, d("2025-01-01"), "Leak", "Low", None, ts("2025-01-01 08:00:00")),
        ],
        "training_sessions": [
            (1, 1, "Evacuation", d("2025-03-01"), 10, Decimal("0.800")),
            (2, 2, "Evacuation", d("2025-04-01"), 30, Decimal("0.905")),
            (3, 4, "Extinguisher", d("2025-05-01"), 5, Decimal("1.000")),
        ],
    }

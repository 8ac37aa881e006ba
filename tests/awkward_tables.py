"""Generate a small dataset in which nearly every row is an edge case.

All data is synthetic, and the malformed dates, paths and log lines are intentional. Values are
drawn from small pools to produce frequent duplicate keys, ties and conflicts. The first value
of each pool is a hot key.
"""

import random
from datetime import datetime
from itertools import cycle
from pathlib import Path

from pyarrow import parquet

from tallyline.schema import (
    ROUTE_SCHEMA,
    TRACKER_COLUMNS,
    TRACKER_SCHEMA,
    UPDATE_SCHEMA,
)
from tests import builders

_ADDRESSES = [
    "a@example.com",
    " a@example.com\t",
    "A@example.com",
    "b@example.com",
    "0",
    " 0.0",
]
_NAMES = ["Ann Lee", " Ann Lee", "Bo/Ra\\y", "Élan <&> 'Ø'", "ann lee", "📦", "\uff21"]
_STATUSES = [
    *(
        "Delivered",
        "Return",
        " DELIVERED\xa0",
        "Dispatched & In Transit",
        "Out of stock",
    ),
    *(
        "Dispatch  Pending",
        "Request Raised",
        "Action pending / In Process",
        "nan",
        "return\n",
    ),
]
_DATES = [
    *(
        "2026-05-03",
        "2026-05-14 23:59:59",
        "06/02/2026",
        "\t2026-06-28\u2003",
        "2026-03-31",
    ),
    *(
        "2026-05-20 00:00:00",
        "2026-07-09",
        "2026-02-30",
        "31/03/2026",
        "2026-05-03 24:00:00",
    ),
    *(
        "2026-5-3",
        "2026-05-3 ",
        "46100",
        "0000-00-00",
        "2026-05-03T10:00:00",
        "0026-12-31",
    ),
]
_VALUE_POOLS = {
    "request_id": ["R0", *(f"R{n}" for n in range(1, 260)), "r1", "R1 "],
    "customer_code": ["C0", *(f"C{n}" for n in range(1, 60)), " C1", "0", "0.0"],
    "customer_alt_code": ["0", *(f"C{n}" for n in range(900)), *["0.0", " "] * 500],
    "item_code": ["P1", "P2", "P2 ", "P3", "P4", "P5", "P6", "P7"],
    "division_code": ["010", "024", " 024", "10.0", "031", "1_0"],
    "affiliate": ["QA", "QB", "QC", "QD"],
    "transporter": ["Swift", " SWIFT", "Slow"],
    "request_status": _STATUSES,
    "rto_reason": [
        *(
            "Hold Delivery",
            "NON CONTACTABLE; incomplete address",
            "non contactable",
            "Damaged",
        ),
        *("Refused to accept, hold delivery", "x" * 5000 + " refused to accept"),
    ],
    "area_code": ["IA100001", "IA2", "IA2 ", "ia2", "IA3", "IA4"],
    "zone_code": [
        "ZN100002",
        "ZN100004",
        "ZN100004\xa0",
        "ZN5",
        "ZN6",
        "zn6",
        "XX7",
        "ZN/../8",
    ],
    **dict.fromkeys(["zone_email", "area_email", "rep_email"], _ADDRESSES),
    **dict.fromkeys(
        ["request_date", "invoice_date", "dispatch_date", "delivery_date"], _DATES
    ),
}
_RULE_SCHEMA = (
    "rule_seq bigint, status_1 string, status_2 string, status_3 string, status_4 string,"
    " status_5 string, final_answer string"
)
_TEST_SCHEMA = (
    "test_seq bigint, sheet_name string, field_name string, equal_to string, has_text string,"
    " also_has string, lacks_text string"
)
_FILED_SCHEMA = (
    "file_path string, row_no bigint, request_id string, item_code string, quantity bigint,"
    " area_code string"
)


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, pool: list):
        """Return the first value a third of the time, otherwise a random value, null or blank."""
        draw = self.random.random()
        if draw < 0.08:
            return self.random.choice([None, None, "", " \t"])
        return pool[0] if draw < 0.41 else self.random.choice(pool)

    def line(self) -> dict:
        line = {
            name: self.pick(_VALUE_POOLS.get(name, _NAMES)) for name in TRACKER_COLUMNS
        }
        return line | {"quantity": self.random.choice([1, 1, 0, -50, 99999, None])}

    def lines(self) -> list[dict]:
        lines = [self.line() for _ in range(600)]
        lines += self.random.sample(lines, 40)
        return [line | {"row_seq": 3 * index} for index, line in enumerate(lines)]

    def updates(self) -> list[dict]:
        rows = []
        for update_id in range(400):
            removed = self.random.random() < 0.15
            hour = self.random.choice([0, 0, 12, 23])
            day = self.random.choice([1, 2, 4, 8, 9, 12])
            metadata = {
                "update_id": update_id,
                "changed_at": datetime(2026, 7, day, hour),
                "removed": removed,
                "row_seq": self.random.choice(
                    [0, *self.random.sample(range(0, 2200, 15), 2)]
                ),
            }
            rows.append(metadata | ({} if removed else self.line()))
        return self.random.sample(rows + rows[:40], 440)

    def rules(self) -> list[tuple]:
        rules = [([status], status.strip()) for status in reversed(_STATUSES)] + [
            ([], "Return")
        ]
        for _ in range(25):
            cells = [self.pick(_STATUSES), *self.random.sample(_STATUSES[3:], 1), None]
            rules.append((self.random.sample(cells, 3), self.pick(_STATUSES)))
        return [
            (seq, *(cells + [None] * 5)[:5], answer)
            for seq, (cells, answer) in enumerate(rules)
        ]

    def report_paths(self) -> list[str]:
        folders = {
            "Summary": ["Reports_20260630", "Reports_20260601", "Reports_20261301"],
            "Consolidated": [
                f"Consolidated_Files_20260630_{ts}" for ts in ("060000", "250000")
            ],
        }
        codes = {
            "Zone": _VALUE_POOLS["zone_code"][:6],
            "Division": _VALUE_POOLS["division_code"][:5],
        }
        paths = [
            f"archive/{dimension}_{folder}/{dimension}_{report_type}_{code}_{name}.xlsx"
            for dimension in codes
            for report_type in folders
            for folder in folders[report_type]
            for code in [*codes[dimension], "ZN99"]
            for name in ("Ann_Lee_20260630", "")
            if self.random.random() < 0.7
        ]
        invalid_names = [
            "~$Zone_Summary_ZN5_a",
            "Division_Summary_010_a",
            "Zone_Summary_ZN5",
        ]
        return (
            paths
            + [f"archive/Zone_Reports_20260630/{name}.xlsx" for name in invalid_names]
            + ["note"]
        )

    def sheet(self, path: str, num_rows: int) -> list[tuple]:
        sheet_name = (
            path.split("/")[1].split("_")[0] if self.random.random() < 0.9 else "Notes"
        )
        anchor = " Area Name" if sheet_name == "Zone" else "# Affiliate"
        headers = [
            "RTO",
            "RTO (I)",
            " Delivered ",
            "Delivered & Hold",
            "Division",
            "Remarks",
        ]
        texts = [
            "7",
            " 12.0",
            "-3",
            "1.5",
            "Total",
            " TOTAL ",
            "Sub Total",
            "<b>&",
            "9" * 16,
        ]

        def make_cell(text: str | None) -> tuple:
            spans = self.random.choices([1, 0, 2, 3], [30, 1, 2, 1], k=2)
            return text, self.random.choice([None, "FFC9DAEE", "00FFFFFF"]), *spans

        margin = [None] * self.random.choice([0, 0, 0, 2, 18, 19])
        grid = [
            [
                *margin,
                make_cell(anchor),
                *(make_cell(self.pick(headers)) for _ in range(5)),
            ]
        ]
        for row_index in range(num_rows):
            is_blank = self.random.random() < 0.2 and (num_rows < 50 or row_index % 2)
            grid.append(
                []
                if is_blank
                else [*margin, *(make_cell(self.pick(texts)) for _ in range(6))]
            )
        return builders.make_sheet_cells(
            path, sheet_name, grid, self.random.choice([1, 3, 7, 7, 14, 15])
        )

    def cells(self, paths: list[str]) -> list[tuple]:
        summary_paths = [path for path in paths if "Summary" in path]
        row_counts = [
            200,
            200,
            *(self.random.choice([0, 4, 9]) for _ in summary_paths[2:]),
        ]
        return [
            cell
            for sheet in zip(summary_paths, row_counts)
            for cell in self.sheet(*sheet)
        ]

    def log(self) -> list[tuple]:
        timestamps = [
            "2026-07-01 05:00:00",
            "2026-06-30 23:59:59.999999",
            "2026-06-30 01:00:00",
        ]
        timestamps += ["2026-06-31 01:00:00", "2026-07-01 05:00:00.12"]
        lines = []
        for _ in range(30):
            prefix = f"{self.random.choice(timestamps)} - Displayed email for"
            zone = self.random.choice(["ZN100002", "ZN100002", "ZN99", "Division"])
            lines.append(f"{prefix} {zone} (A (x) - b) - {self.pick(_ADDRESSES) or ''}")
            lines += [
                f"{prefix} Division 010 ()",
                "   TO: a; b;",
                "   CC: ",
                "   BCC: c",
                "",
            ]
        sampled_lines = [
            (n, text) for n, text in enumerate(lines, 1) if self.random.random() < 0.9
        ]
        return [
            (f"log{n // 120}", n, t[:40] if n % 11 == 0 else t)
            for n, t in sampled_lines
        ]

    def contents(self, paths: list[str]) -> list[tuple]:
        """Generate single-part and multipart extracts, some missing the first or a middle part."""
        multipart_suffixes = ["", *(f"_{part_no}" for part_no in range(2, 12))]
        suffixes = cycle(
            [[""], multipart_suffixes, ["_2"], ["", "_3"], ["", "_02", "_1", " - Copy"]]
        )
        return [
            (path.replace(".xlsx", f"{suffix}.xlsx"), suffix.encode())
            for path in paths
            if "Consolidated" in path
            for suffix in next(suffixes)
        ]

    def filed(self, lines: list[dict]) -> list[dict]:
        names = [
            "Zone_Consolidated_ZN100002_a.xlsx",
            "Zone_Consolidated_ZN5_.xlsx",
            "Zone_x_ZN5",
        ]
        rows = (
            self.random.choices(lines, k=300)
            + [self.line() for _ in range(30)]
            + [{}] * 30
        )
        return [
            row | {"file_path": f"a_b/{self.random.choice(names)}", "row_no": row_no}
            for row_no, row in enumerate(rows)
        ]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write all tables except the uploaded workbooks to `output_dir` as Parquet."""
    generator = _TableGenerator(seed)
    lines = generator.lines()
    paths = generator.report_paths()
    recipients = [
        (
            seq,
            "QZ",
            generator.pick(_VALUE_POOLS["division_code"][:4]),
            None,
            generator.pick(_ADDRESSES),
        )
        for seq in range(20, 0, -1)
    ]
    routes = [
        (1, "cc", "QA", ["z@example.com", None, "b@example.com"]),
        (2, "cc", "QA", ["b@example.com"]),
        (3, "cc", "QB", None),
        (4, "cc", None, ["nobody@example.com"]),
        (5, "default_cc", None, ["desk@example.com"]),
    ]
    header_tests = [
        (1, "Zone", "area_label", None, "Area Name"),
        (2, "Zone", "rto", "RTO"),
        (3, "Zone", "rto", None, "RTO", "("),
        (4, "Zone", "delivered", None, "Delivered", None, "Hold"),
        (5, "Division", "division_code", "Division"),
        (6, "Division", "rto", None, "RTO"),
        (7, "Division", "cancelled"),
    ]
    tables = {
        "tracker_lines": (generator.random.sample(lines, len(lines)), TRACKER_SCHEMA),
        "tracker_updates": (generator.updates(), UPDATE_SCHEMA),
        "status_rules": (generator.rules(), _RULE_SCHEMA),
        "draft_rules": (generator.rules(), _RULE_SCHEMA),
        "division_recipients": (recipients, builders.RECIPIENT_SCHEMA),
        "copy_routes": (routes, ROUTE_SCHEMA),
        "header_tests": (header_tests, _TEST_SCHEMA),
        "report_files": (
            [(p, len(p), builders.RUN_AT) for p in paths],
            builders.FILE_SCHEMA,
        ),
        "report_cells": (generator.cells(paths), builders.CELL_SCHEMA),
        "filed_lines": (generator.filed(lines), _FILED_SCHEMA),
        "report_contents": (
            generator.contents(paths),
            "file_path string, file_bytes binary",
        ),
        "mail_log": (generator.log(), builders.LOG_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        parquet.write_table(
            builders.make_arrow_table(rows, schema), output_dir / f"{name}.parquet"
        )

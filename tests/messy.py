"""Small synthetic datasets in which every kind of data quality issue is common.

Values are drawn from short lists so that ties, duplicates and key collisions occur frequently.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

GENERIC_CUSTOMERS = ["Walk-in Customer"] * 4 + [
    "Home Sales Customer",
    "HUNGER STATION",
    "KETA",
    "JAHEZ",
    "TO YOU",
]
NAMED_CUSTOMERS = [
    "Ada",
    "Ada",
    "ada",
    " Ada  ",
    "Bo  Li",
    "bo li",
    "\N{LATIN CAPITAL LETTER E WITH ACUTE}lan",
    "jahez",
    "",
]
CUSTOMERS = [*GENERIC_CUSTOMERS, *NAMED_CUSTOMERS, "walk-in  customer", None]

WAREHOUSES = {
    "Saihat": "W1",
    "Faisaliya": "W2",
    "Doha": "W1",
    'Kiosk 7/B, "east"': None,
    "\N{ARABIC LETTER FEH}\N{ARABIC LETTER REH} \\ 2\nnew": "W3",
    "Idle": "W4",
}
BRANCHES = ["Saihat"] * 3 + list(WAREHOUSES)[:-1] + ["saihat", "Doha ", "", None]

MODE_TYPES = {
    "Cash": "Cash",
    "Cash-Saihat": "Cash",
    "Cash-FA": "Cash",
    "Cash-Doha": None,
    "Petty Cash": "Cash",
    "Cash - Main": "Cash",
    "Float": "Cash",
    "Cashback": "General",
    "Card": "Bank",
    "Card-SA": "Bank",
    "Card-FA": "Bank",
    "Card-DO": "Bank",
    "Bank - Card": "Bank",
    "Bank - Cash": "Bank",
    "Mada": "Bank",
    "Wire": "Bank",
}
MODES = [
    *MODE_TYPES,
    "Cash",
    "Card",
    "Card",
    "Visa",
    "cash",
    "Credit Sale",
    "Old - Credit Sale",
    "",
    None,
    None,
]

AMOUNTS = [
    Decimal(text)
    for text in ("10", "10", "10", "20", "25.55", "100", "0.01", "0", "-10", "-25.55")
]
DAYS = [
    date(2026, 1, 1) + timedelta(days=n)
    for n in (-2, -1, 0, 0, 0, 1, 7, 14, 30, 31, 66, 90, 130, 180, 181, 182)
]
TIMES = [
    *(
        "00:00:00",
        "02:30:00",
        "02:59:59.999999",
        "03:00:00",
        "03:00:00.0",
        "03:00:00.000001",
    ),
    *(
        "03:59:59.999999",
        "04:00:00",
        "04:00:00.000000",
        "04:00:00.000001",
        "04:01:00",
        "05:30:00",
    ),
    *(
        "12:00:00",
        "12:00:00",
        "12:00:30.5",
        "13:30:00",
        "13:30:30.500001",
        "23:59:59.5",
    ),
    *("24:00:00", "4:00:00", "12:00:00\n", "12:00:00.1234567", "", None),
]
REPORTS = [
    *("collection_ledger", "collection_by_precedence", "pos_tender_tree"),
    *(
        "collection_all_branches",
        "invoice_register",
        "branch_invoice_register",
        "other",
        None,
    ),
]
BRANCH_FILTERS = [
    "Saihat",
    "Doha",
    " Saihat,\N{NO-BREAK SPACE}Doha\t, ,Saihat",
    "saihat,Nowhere",
    ", ,",
    " ",
    "",
    None,
]


def generate_messy_tables(seed: int, n_invoices: int = 900) -> dict[str, list[dict]]:
    """Generate all source tables. The output is deterministic for a given seed."""
    factory = _RowGenerator(random.Random(seed), n_invoices)
    changes = [factory.change(change_id) for change_id in range(n_invoices // 2)]
    changes += factory.random.sample(changes, len(changes) // 8)
    factory.random.shuffle(changes)
    tables = {
        "invoices": [factory.invoice(name) for name in factory.invoices],
        "till_payments": [factory.till_row(i) for i in range(2 * n_invoices)],
        "payment_entries": [factory.entry(name) for name in factory.entries],
        "allocations": [factory.allocation() for _ in range(3 * n_invoices // 2)],
        "sales_orders": [factory.order(name) for name in factory.orders],
        "payment_modes": [
            {"name": name, "type": mode_type} for name, mode_type in MODE_TYPES.items()
        ],
        "branches": [
            {"name": name, "warehouse": warehouse}
            for name, warehouse in WAREHOUSES.items()
        ],
        "branch_users": [
            {"parent": branch, "user": user}
            for branch, user in [
                ("Saihat", "a"),
                ("Saihat", "a"),
                ("Doha", "a"),
                ("Gone", "b"),
                ("Idle", "c"),
            ]
        ],
        "invoice_changes": changes,
        "invoice_exports": [
            factory.export_line(line_id) for line_id in range(n_invoices // 3)
        ],
        "report_requests": [
            factory.request(request_id) for request_id in range(n_invoices // 2)
        ],
    }
    _add_near_duplicates(tables, factory.random)
    return tables


def _add_near_duplicates(tables: dict[str, list[dict]], rng: random.Random) -> None:
    """Add near-duplicate sales, returns and payment entries, with time gaps on both sides of the jobs' thresholds."""
    common_fields = {"docstatus": 1, "customer": "Ada", "pos_profile": "Doha"}
    thresholds = [timedelta(0), timedelta(seconds=60), timedelta(days=14)]
    for i, gap in enumerate(
        [
            *thresholds,
            *(threshold + timedelta(microseconds=1) for threshold in thresholds),
        ]
    ):
        start = datetime(2026, 2, 28, 23, 59, 30)
        for copy_index, (posted_at, is_return) in enumerate(
            [(start, 0), (start, 0), (start + gap, i % 3 // 2)]
        ):
            posting_fields = {
                "posting_date": posted_at.date(),
                "posting_time": posted_at.time().isoformat(),
            }
            sale_fields = {
                "name": f"TWIN-{i}{copy_index}",
                "grand_total": Decimal(70 + i),
                "is_return": is_return,
            }
            tables["invoices"].append(common_fields | posting_fields | sale_fields)
    for i in range(30):
        day = rng.choice([*DAYS[:7], date(2026, 1, 5), None])
        mode = rng.choice(["Wire", None])
        entry = {
            "name": f"TWICE-{i}",
            "docstatus": 1,
            "posting_date": day,
            "mode_of_payment": mode,
        }
        reference = {
            "reference_doctype": "Sales Invoice",
            "reference_name": f"TWIN-{i % 2}0",
        }
        tables["payment_entries"].append(entry)
        tables["allocations"].append(
            {
                "parent": entry["name"],
                "allocated_amount": Decimal(4 + i % 2),
                **reference,
            }
        )


class _RowGenerator:
    def __init__(self, rng: random.Random, n_invoices: int):
        self.random = rng
        self.pick = rng.choice
        numbers = rng.sample(range(n_invoices * 5 // 4), n_invoices)
        self.invoices = [
            f"{self.pick(['INV-A'] * 8 + ['INV-B', 'inv-a'])}-{number:04d}"
            for number in numbers
        ]
        self.invoices += [
            "INV-A-7",
            "INV-A-x",
            "plain",
            "-5",
            "-9",
            "INV-C-" + "9" * 18,
            "INV-C-1",
        ]
        self.entries = [f"PAY-{number}" for number in range(n_invoices // 2)]
        self.orders = [
            f"ORD-{number}" for number in range(n_invoices // 8)
        ] + self.invoices[:2]
        self.states = [self.invoice("") for _ in range(4)]

    def amount(self) -> Decimal | None:
        return self.pick([*AMOUNTS, None])

    def day(self) -> date | None:
        return self.pick([*DAYS, None])

    def instant(self) -> datetime:
        day = self.pick(DAYS)
        return datetime(day.year, day.month, day.day, 4) + timedelta(
            microseconds=self.pick([0, 1, 1_999_999])
        )

    def invoice_name(self) -> str | None:
        """Return a random invoice name, skewed so that a third of the draws hit a few hot keys."""
        return self.pick(
            self.pick(
                [
                    self.invoices[:12],
                    self.invoices,
                    [*self.invoices, *["gone", "", None] * 9],
                ]
            )
        )

    def invoice(self, name: str) -> dict:
        return {
            "name": name,
            "customer": self.pick(CUSTOMERS),
            "pos_profile": self.pick(BRANCHES),
            "posting_date": self.day(),
            "posting_time": self.pick(TIMES),
            "docstatus": self.pick([1] * 12 + [0, 2, None]),
            "is_pos": self.pick([1, 1, 1, 0, None]),
            "is_return": self.pick([0, 0, 0, 0, 1, 1, 2, None]),
            "grand_total": self.amount(),
            "paid_amount": self.pick([self.amount(), Decimal(0)]),
            "change_amount": self.pick(
                [self.amount(), Decimal(0), Decimal(0), Decimal(1)]
            ),
            "modified": self.pick([self.instant(), self.instant(), None]),
        }

    def till_row(self, row_id: int) -> dict:
        return {
            "name": f"row{row_id}",
            "parent": self.invoice_name(),
            "parenttype": self.pick(["Sales Invoice"] * 10 + ["POS Invoice", None]),
            "parentfield": self.pick(["payments"] * 10 + ["refunds", None]),
            "mode_of_payment": self.pick(MODES),
            "amount": self.amount(),
        }

    def entry(self, name: str) -> dict:
        return {
            "name": name,
            "docstatus": self.pick([1] * 8 + [0, 2, None]),
            "payment_type": self.pick(
                ["Receive"] * 5 + ["Pay", "Internal Transfer", None]
            ),
            "posting_date": self.day(),
            "mode_of_payment": self.pick(MODES),
        }

    def allocation(self) -> dict:
        doctype = self.pick(
            ["Sales Invoice"] * 7 + ["Sales Order"] * 3 + ["Journal Entry", None]
        )
        order_names = [*self.orders, *["gone", "", None] * 3]
        return {
            "parent": self.pick(
                self.pick([self.entries[:30], [*self.entries, "gone", None]])
            ),
            "reference_doctype": doctype,
            "reference_name": (
                self.pick(order_names)
                if doctype == "Sales Order"
                else self.invoice_name()
            ),
            "allocated_amount": self.amount(),
            "advance_voucher_type": self.pick(
                ["Sales Order", "Sales Order", "Journal Entry", "", None, None]
            ),
            "advance_voucher_no": self.pick(order_names),
        }

    def order(self, name: str) -> dict:
        warehouse = self.pick(["W1", "W1", "W2", "W3", "W9", None])
        return {
            "name": name,
            "customer": self.pick(CUSTOMERS),
            "set_warehouse": warehouse,
        }

    def change(self, change_id: int) -> dict:
        name = self.invoice_name() or f"NEW-{self.random.randrange(5)}"
        op = self.pick(["upsert"] * 4 + ["delete", "DELETE"])
        payload = self.pick([self.invoice(name), self.pick(self.states)])
        if op == "delete" and self.pick([True, True, False]):
            payload = {}
        return {
            **payload,
            "change_id": change_id,
            "op": op,
            "name": name,
            "modified": self.instant(),
        }

    def export_line(self, line_id: int) -> dict:
        fields = self.invoice(
            self.pick([f"OFF-{number}" for number in range(40)] + ["", None, 7])
        )
        del fields["modified"]
        edge_case_amounts = ["12.345", -0.005, 1e2, "12 net", 1e16, True, [1]]
        fields["posting_date"] = self.pick(
            [str(self.pick(DAYS))] * 9 + ["2026-02-30", "2026-1-5", None]
        )
        fields["grand_total"] = self.pick(
            [self.amount(), self.amount(), self.pick(edge_case_amounts)]
        )
        fields["paid_amount"] = self.pick([self.amount(), self.pick(edge_case_amounts)])
        fields["is_pos"] = self.pick([1, 0, "1", 1.5, "yes", 2**40, None])
        payments = [
            {
                "mode_of_payment": self.pick(MODES),
                "amount": self.pick([self.amount(), self.pick(edge_case_amounts)]),
            }
            for _ in range(self.random.randrange(4))
        ]
        fields["payments"] = self.pick(
            [payments] * 4 + [[None, 5, {}, *payments], None, "none"]
        )
        text = json.dumps(fields, default=float, ensure_ascii=self.pick([True, False]))
        # Intentionally malformed records.
        malformed = [
            None,
            "",
            text[:-1],
            text + "}",
            f"{text},{text}",
            f"[{text}]",
            text.replace('"', "'"),
            "null",
        ]
        body = self.pick([text, text, text, f" \t{text}\r\n", self.pick(malformed)])
        return {
            "line_id": line_id,
            "source_file": f"till{self.random.randrange(6)}.jsonl",
            "body": body,
        }

    def request(self, request_id: int) -> dict:
        return {
            "request_id": request_id,
            "report": self.pick(REPORTS),
            "requested_by": self.pick(["a", "b", "c", "d", None]),
            "requested_at": self.instant(),
            "from_date": self.day(),
            "to_date": self.day(),
            "pos_profile": self.pick(BRANCH_FILTERS),
        }

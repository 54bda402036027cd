"""A builder of small synthetic datasets for tests with hand-calculated expected results."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame

from tests.support import collect_dicts, write_tables

DAY = date(2026, 1, 10)
JANUARY = date(2026, 1, 1)

CASH_TYPE_MODES = ["Cash", "Cash-Saihat", "Cash-FA", "Cash-Doha", "Petty Cash"]
BANK_MODES = ["Card", "Card-SA", "Card-FA", "Card-DO", "Mada", "Visa", "Wire"]
BRANCHES = ["Saihat", "Faisaliya", "Doha", "Branch-4"]


def days_after(n_days: int) -> date:
    return DAY + timedelta(days=n_days)


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


class Shop:
    """Test data builder. By default, documents are submitted and posted to Saihat at noon on `DAY`."""

    def __init__(self, branches=BRANCHES):
        self.tables = defaultdict(list)
        self.tables["branches"] = [
            {"name": name, "warehouse": f"WH-{name}"} for name in branches
        ]
        self.tables["payment_modes"] = [
            {"name": name, "type": "Cash" if name in CASH_TYPE_MODES else "Bank"}
            for name in CASH_TYPE_MODES + BANK_MODES
        ]

    def invoice(self, name, total, till_payments=(), change=0, **columns) -> "Shop":
        """Add an invoice and its till payments, given as (mode, amount) pairs."""
        paid = sum(money(amount) or 0 for _, amount in till_payments)
        self.tables["invoices"].append(
            invoice_row(name, total, paid, change, **columns)
        )
        for i, (mode, amount) in enumerate(till_payments):
            self.tables["till_payments"].append(
                {
                    "name": f"{name}/{i}",
                    "parent": name,
                    "parenttype": "Sales Invoice",
                    "parentfield": "payments",
                    "mode_of_payment": mode,
                    "amount": money(amount),
                }
            )
        return self

    def order(self, name, customer="Customer-7", branch="Saihat") -> "Shop":
        self.tables["sales_orders"].append(
            {"name": name, "customer": customer, "set_warehouse": f"WH-{branch}"}
        )
        return self

    def entry(self, name, mode, **columns) -> "Shop":
        """Add a payment entry, which becomes the parent of subsequent allocations."""
        defaults = {"docstatus": 1, "payment_type": "Receive", "posting_date": DAY}
        self.tables["payment_entries"].append(
            {"name": name, "mode_of_payment": mode, **defaults, **columns}
        )
        return self

    def pays(self, invoice, amount, citing=None) -> "Shop":
        voucher = (
            {"advance_voucher_type": "Sales Order", "advance_voucher_no": citing}
            if citing
            else {}
        )
        return self._allocation("Sales Invoice", invoice, amount, **voucher)

    def prepays(self, order, amount) -> "Shop":
        return self._allocation("Sales Order", order, amount)

    def write(self, source_dir: Path) -> str:
        return write_tables(source_dir, self.tables)

    def _allocation(self, kind, reference_name, amount, **voucher) -> "Shop":
        self.tables["allocations"].append(
            {
                "parent": self.tables["payment_entries"][-1]["name"],
                "reference_doctype": kind,
                "reference_name": reference_name,
                "allocated_amount": money(amount),
                **voucher,
            }
        )
        return self


def invoice_row(name, total, paid=0, change=0, **columns) -> dict:
    return {
        "name": name,
        "customer": "Walk-in Customer",
        "pos_profile": "Saihat",
        "posting_date": DAY,
        "posting_time": "12:00:00",
        "docstatus": 1,
        "is_pos": 1,
        "is_return": 0,
        "grand_total": money(total),
        "paid_amount": money(paid),
        "change_amount": money(change),
        **columns,
    }


def format_tree(tree: DataFrame | list[dict]) -> list[str]:
    """Format a tree report in row order, with one string per group ('group amount: line amount, ...') or summary."""
    lines = []
    for row in collect_dicts(tree) if isinstance(tree, DataFrame) else tree:
        text = f"{row['name']} {row['amount'].normalize():f}"
        if row["row_kind"] == "line":
            lines[-1] += f"{', ' if ':' in lines[-1] else ': '}{text}"
        else:
            lines.append(text)
    return lines


def summary_lines(cash, card, without_vat, vat, total) -> list[str]:
    return [
        f"Total Cash (Counter + Home) {cash}",
        f"Total Card (Counter + Home) {card}",
        f"Total W/O VAT {without_vat}",
        f"Total VAT (15%) {vat}",
        f"TOTAL {total}",
    ]

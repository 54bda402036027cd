"""Business rules for a retail chain: generic customer accounts, payment modes, day cutoffs and VAT rate."""

from dataclasses import dataclass
from datetime import time
from decimal import Decimal

# Text used in report group labels.
COUNTER_SALES = "Counter Sales"
HOME_SALES = "Home Sales"
ONLINE_SALES = "Online Sales"
CASH = "Cash"
CARD = "Card"
CREDIT_SALE = "Credit Sale"
SALES_ADVANCE = "Sales Advance"
RETURN = "Return"
NO_MODE = "None"


@dataclass(frozen=True)
class Platform:
    """A delivery platform's billing customer, and its column name and label in the registers."""

    customer: str
    column: str
    label: str


@dataclass(frozen=True)
class BranchTenders:
    """Payment modes for a branch's cash drawer and card terminals."""

    branch: str
    cash_mode: str
    card_modes: tuple[str, ...]

    @property
    def modes(self) -> tuple[str, ...]:
        return (self.cash_mode, *self.card_modes)


@dataclass(frozen=True)
class Rules:
    """Chain-specific configuration not stored in the source tables. Strings are always matched exactly."""

    # Generic customer accounts that represent a whole sales channel or a delivery platform.
    walk_in_customer: str = "Walk-in Customer"
    home_customer: str = "Home Sales Customer"
    platforms: tuple[Platform, ...] = (
        Platform("HUNGER STATION", "hunger_station", "HUNGER STATION"),
        Platform("KETA", "keeta", "KEETA"),
        Platform("JAHEZ", "jahez", "JAHEZ"),
        Platform("TO YOU", "to_you", "TO YOU"),
    )

    # Branch-specific payment modes, and the name prefixes that identify card modes.
    branch_tenders: tuple[BranchTenders, ...] = (
        BranchTenders("Saihat", "Cash-Saihat", ("Card-SA", "Card-FA")),
        BranchTenders("Faisaliya", "Cash-FA", ("Card-FA",)),
        BranchTenders("Doha", "Cash-Doha", ("Card-DO", "Card-FA")),
    )
    card_prefixes: tuple[str, ...] = ("Card", "Mada", "Visa")

    # Shops stay open past midnight. A branch's business day ends at `branch_cutoff`; head office's
    # multi-branch reports start their business day at `chain_cutoff`.
    branch_cutoff: time = time(4)
    chain_cutoff: time = time(3)

    # Prices include VAT at this rate.
    vat_percent: Decimal = Decimal(15)

    def __post_init__(self) -> None:
        if self.branch_cutoff.microsecond or self.chain_cutoff.microsecond:
            raise ValueError("a day cutoff must fall on a whole second")
        if not isinstance(self.vat_percent, Decimal) or self.vat_percent < 0:
            raise ValueError("vat_percent must be a Decimal that is not negative")

    @property
    def platform_customers(self) -> list[str]:
        return [platform.customer for platform in self.platforms]

    @property
    def standing_customers(self) -> list[str]:
        return [self.walk_in_customer, self.home_customer, *self.platform_customers]

    @property
    def branch_modes(self) -> list[str]:
        """The distinct payment modes of all branches, sorted."""
        return sorted(
            {mode for tenders in self.branch_tenders for mode in tenders.modes}
        )


DEFAULT_RULES = Rules()

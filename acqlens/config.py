"""Run settings shared by every model."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

# Column types for money and exchange rates.
MONEY = "decimal(22,9)"
RATE = "decimal(15,9)"
RATIO = "decimal(38,9)"

# Prefixes that the measurement partner sometimes writes before a paid
# campaign id; removed (one, case-sensitive) when cleaning event ids.
CAMPAIGN_ID_PREFIXES = ("meta_", "tiktok_", "google_")

# Platforms the account lookup may name.
ACCEPTED_PLATFORMS = ("meta", "tiktok", "google")

# Known values of the enumerated feed columns.
EVENT_TYPES = ("install", "trial_start", "purchase")
TRANSACTION_TYPES = ("charge", "refund")
SPEND_CURRENCIES = ("USD", "EUR")

# Join key that stands for organic (unattributed) users in the report,
# and the channel label it gets.
ORGANIC_KEY = "(organic)"
ORGANIC_CHANNEL = "Organic"


@dataclass(frozen=True)
class Settings:
    """Report time zone, reporting currency and the reconciliation tolerance.

    Exchange rates are always quoted as US dollars per unit, so the only
    reporting currency that gives consistent numbers is USD; anything else
    is rejected instead of silently mixing currencies.
    """

    report_timezone: str = "America/New_York"
    reporting_currency: str = "USD"
    reconciliation_tolerance: Decimal = Decimal("0.005")

    def __post_init__(self) -> None:
        if self.reporting_currency != "USD":
            raise ValueError(
                "exchange rates are USD per unit; reporting_currency must be 'USD', "
                f"got {self.reporting_currency!r}"
            )
        if not self.report_timezone:
            raise ValueError("report_timezone must be set")


DEFAULT = Settings()

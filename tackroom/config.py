"""Business parameters of the seller, held in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class Settings:
    """Parameters shared by every job.

    fee_rates: marketplace fee per channel, as a fraction of line gross.
    wholesale_channels: channels labelled 'wholesale'; the rest are 'retail'.
    lead_time_days: supplier lead time; the watch band ends at twice this.
    short_window_days, long_window_days: trailing sales windows.
    min_products, min_order_lines: row-count floors of the quality suites.
    margin_range: accepted gross margin band (a warning, not an error).
    max_on_hand: largest believable stock count.
    """

    # Marketplace fee rates, in the order the seller lists its channels.
    fee_rates: tuple[tuple[str, Decimal], ...] = (
        ("amazon", Decimal("0.150")),
        ("walmart", Decimal("0.120")),
        ("ebay", Decimal("0.130")),
        ("etsy", Decimal("0.065")),
        ("faire", Decimal("0.150")),
    )
    wholesale_channels: frozenset[str] = field(default_factory=lambda: frozenset({"faire"}))
    lead_time_days: int = 21
    short_window_days: int = 7
    long_window_days: int = 28
    min_products: int = 100
    min_order_lines: int = 1000
    margin_range: tuple[Decimal, Decimal] = (Decimal("0.2"), Decimal("0.8"))
    max_on_hand: int = 100000

    @property
    def channels(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.fee_rates)

    def channel_type(self, channel: str) -> str:
        return "wholesale" if channel in self.wholesale_channels else "retail"


DEFAULT_SETTINGS = Settings()

# Stockout risk classes, from most to least urgent.
RISK_CLASSES = ("no_recent_sales", "reorder_now", "watch", "healthy")

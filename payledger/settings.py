"""Payout parameters.

A settings version is one row of the ``payout_settings`` table; the row with
the latest ``saved_at`` is in force.  Parameters are applied to plans as
literals, so a settings table is read once per job (it holds a handful of
saved versions, never data rows).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.functions.text import split_keywords

NET_SALES = "Based on Net Sales"
ORDER_VALUE = "Based on Order Value"
CUSTOMER_PAYOUT = "Based on Customer Payout"
VAT_METHODS = (NET_SALES, ORDER_VALUE, CUSTOMER_PAYOUT)

DEFAULT_KEYWORDS = "hold,payment dispute,claim,cancellation"


@dataclass(frozen=True)
class PayoutSettings:
    vat_method: str = NET_SALES
    vat_rate: float = 20.0
    vat_threshold: float = 500.0
    refund_handling_fee: float = 0.0
    default_return_postage: float = 0.0
    dispute_keywords: str = DEFAULT_KEYWORDS
    active_listing_date: str | None = None
    settings_id: int | None = None
    saved_at: dt.datetime | None = field(default=None, compare=False)

    def __post_init__(self) -> None:
        if self.vat_method not in VAT_METHODS:
            raise ValueError(f"unknown VAT method {self.vat_method!r}; expected one of {VAT_METHODS}")

    @property
    def keywords(self) -> list[str]:
        return split_keywords(self.dispute_keywords)

    def with_method(self, method: str) -> "PayoutSettings":
        return PayoutSettings(**{**self.as_dict(), "vat_method": method, "saved_at": self.saved_at})

    def as_dict(self) -> dict:
        return {
            "vat_method": self.vat_method,
            "vat_rate": self.vat_rate,
            "vat_threshold": self.vat_threshold,
            "refund_handling_fee": self.refund_handling_fee,
            "default_return_postage": self.default_return_postage,
            "dispute_keywords": self.dispute_keywords,
            "active_listing_date": self.active_listing_date,
            "settings_id": self.settings_id,
        }

    def rule_key(self) -> str:
        """Stable text of the parameters that change ledger values."""
        return "|".join(
            str(v)
            for v in (
                self.vat_method,
                self.vat_rate,
                self.vat_threshold,
                self.refund_handling_fee,
                self.default_return_postage,
            )
        )


_FIELDS = [
    "settings_id",
    "saved_at",
    "vat_method",
    "vat_rate",
    "vat_threshold",
    "refund_handling_fee",
    "default_return_postage",
    "dispute_keywords",
    "active_listing_date",
]


def _from_row(row) -> PayoutSettings:
    d = row.asDict()
    return PayoutSettings(
        vat_method=d["vat_method"],
        vat_rate=float(d["vat_rate"]),
        vat_threshold=float(d["vat_threshold"]),
        refund_handling_fee=float(d["refund_handling_fee"]),
        default_return_postage=float(d["default_return_postage"]),
        dispute_keywords=d.get("dispute_keywords") or "",
        active_listing_date=d.get("active_listing_date"),
        settings_id=d.get("settings_id"),
        saved_at=d.get("saved_at"),
    )


def all_versions(settings: DataFrame) -> list[PayoutSettings]:
    """Every saved version, oldest first."""
    rows = settings.select(*_FIELDS).orderBy("saved_at", "settings_id").collect()
    return [_from_row(r) for r in rows]


def in_force(settings: DataFrame, at: dt.datetime | None = None) -> PayoutSettings:
    """The version with the latest saved_at (at or before ``at`` when given).

    With ``at`` earlier than every version, the earliest version applies.
    """
    df = settings.select(*_FIELDS)
    if at is not None:
        stamp = F.lit(at.isoformat(sep=" ")).cast(df.schema["saved_at"].dataType)
        before = df.filter(F.col("saved_at") <= stamp)
        rows = before.orderBy(F.col("saved_at").desc(), F.col("settings_id").desc()).limit(1).collect()
        if rows:
            return _from_row(rows[0])
        rows = df.orderBy("saved_at", "settings_id").limit(1).collect()
    else:
        rows = df.orderBy(F.col("saved_at").desc(), F.col("settings_id").desc()).limit(1).collect()
    if not rows:
        return PayoutSettings()
    return _from_row(rows[0])

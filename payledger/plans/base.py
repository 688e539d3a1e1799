"""Shared building blocks of the jobs: histories, canonical lines, the ledger.

Every job reads the feed tables from a data folder given as an argument.
The histories are the deduplicated line tables (first arrival per
fingerprint); restricting the input to lines received by a moment gives the
history as it stood then.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.operators import canonical, dedup, ledger
from payledger.settings import PayoutSettings, in_force
from payledger.sources import tables
from payledger.sources.store import joined_in_place, materialize, sorted_in_memory

# The processing day used by the jobs: the last day uploads were received.
PROCESSING_DAY = dt.date(2026, 2, 1)
# Order numbers, in lower case, that stand for no number; a missing one reads 'nan'.
NO_ORDER = ["", "-", "--", "nan"]
# The moment the time-travel jobs look back to.
CUTOFF = dt.datetime(2025, 1, 1, 0, 0, 0)


def marketplace_history(spark: SparkSession, data_dir: str, received_by: dt.datetime | None = None) -> DataFrame:
    return dedup.first_arrivals(tables.marketplace(spark, data_dir, received_by))


def backoffice_history(spark: SparkSession, data_dir: str, received_by: dt.datetime | None = None) -> DataFrame:
    return dedup.first_arrivals(tables.backoffice(spark, data_dir, received_by))


def _canonical(lines: DataFrame, canonical_lines: Callable) -> DataFrame:
    """Canonical lines with their fingerprint in half its length: typed values are smaller to shuffle than texts."""
    lines = canonical_lines(dedup.with_fingerprint(lines), ("fingerprint",))
    return lines.withColumn("fingerprint", F.unhex("fingerprint"))


def canonical_marketplace(spark: SparkSession, data_dir: str, received_by: dt.datetime | None = None) -> DataFrame:
    lines = _canonical(tables.marketplace(spark, data_dir, received_by), canonical.canonical_marketplace)
    return dedup.first_arrivals(lines).drop("fingerprint")


def canonical_backoffice(spark: SparkSession, data_dir: str, received_by: dt.datetime | None = None) -> DataFrame:
    lines = _canonical(tables.backoffice(spark, data_dir, received_by), canonical.canonical_backoffice)
    return dedup.first_arrivals(lines).drop("fingerprint")


def settings_in_force(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> PayoutSettings:
    return in_force(tables.settings(spark, data_dir), at)


def full_ledger(
    spark: SparkSession,
    data_dir: str,
    settings: PayoutSettings | None = None,
    as_of: dt.date = PROCESSING_DAY,
    received_by: dt.datetime | None = None,
) -> DataFrame:
    """The ledger with ``verify_flag`` and ``bo_matched`` beside its columns."""
    s = settings or settings_in_force(spark, data_dir)
    return ledger_of_written(*written_orders(spark, data_dir, s, received_by), s, as_of)


def written_orders(
    spark: SparkSession, data_dir: str, s: PayoutSettings, received_by: dt.datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """What the ledger of the deduplicated feeds is made of (see ``write_orders``)."""
    market = _canonical(tables.marketplace(spark, data_dir, received_by), canonical.canonical_marketplace)
    office = _canonical(tables.backoffice(spark, data_dir, received_by), canonical.canonical_backoffice)
    return write_orders(spark, market, office, s, dedup.first_arrivals)


def ledger_of_history(
    spark: SparkSession, market: DataFrame, office: DataFrame, s: PayoutSettings, as_of: dt.date
) -> DataFrame:
    """The ledger over canonical lines that are deduplicated already."""
    return ledger_of_written(*write_orders(spark, market, office, s, lambda lines, key=None: lines), s, as_of)


def write_orders(
    spark: SparkSession, market: DataFrame, office: DataFrame, s: PayoutSettings, deduplicated: Callable
) -> tuple[DataFrame, DataFrame]:
    """Write one row per order with the facts of both feeds, and the back-office lines without an order number.

    Equal lines have equal order numbers but for case, so each feed is shuffled once, by order, and is then
    deduplicated, rolled up and joined in place. Lines without an order number would all meet in one task; these
    few are deduplicated by content and rolled up by partial sums.
    """
    feeds = market, office
    market, office = (lines.withColumn("order", F.lower("order_key")) for lines in feeds)
    numbered, key = ~F.col("order").isin(NO_ORDER), ["order", "fingerprint"]
    with joined_in_place(spark), sorted_in_memory(spark, *feeds):
        orders = ledger.orders_with_lines(
            *(deduplicated(lines.where(numbered).repartition("order"), key) for lines in (market, office)),
            s.keywords,
            ("order", "order_key"),
        )
        unnumbered = ledger.marketplace_rollup(deduplicated(market.where(~numbered)), s.keywords)
        return _write_both(
            spark,
            orders.unionByName(unnumbered, allowMissingColumns=True),
            "marketplace-orders",
            deduplicated(office.where(~numbered)),
            "backoffice-canonical",
        )


def ledger_of_written(orders: DataFrame, rest: DataFrame, s: PayoutSettings, as_of: dt.date) -> DataFrame:
    """The ledger from what ``write_orders`` wrote."""
    numbered = ~F.lower("order_key").isin(NO_ORDER)
    unnumbered = orders.where(~numbered).drop("_bo_owner", "_bo_sku", "shipping_cost", "bo_matched", "is_manual", "office_lines")
    return ledger.ledger_of_facts(orders.where(numbered), s, as_of).unionByName(
        ledger.ledger_of_orders(unnumbered, rest, s, as_of)
    )


def _write_both(
    spark: SparkSession, market: DataFrame, market_label: str, office: DataFrame, office_label: str
) -> tuple[DataFrame, DataFrame]:
    """Write two tables at once: they are independent jobs, and together they keep every core busy."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        first = pool.submit(materialize, spark, market, market_label)
        second = pool.submit(materialize, spark, office, office_label)
        return first.result(), second.result()


def canonical_histories(
    spark: SparkSession, data_dir: str, received_by: dt.datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Both canonical histories, written once to the shared folder.

    For jobs that read a history in several branches; writing it once
    keeps the deduplication shuffle from running per branch.
    """
    market = canonical_marketplace(spark, data_dir, received_by)
    office = canonical_backoffice(spark, data_dir, received_by)
    with sorted_in_memory(spark, tables.marketplace(spark, data_dir, received_by), tables.backoffice(spark, data_dir, received_by)):
        return _write_both(spark, market, "marketplace-canonical", office, "backoffice-canonical")


def stored_ledger(
    spark: SparkSession,
    data_dir: str,
    settings: PayoutSettings | None = None,
    as_of: dt.date = PROCESSING_DAY,
    received_by: dt.datetime | None = None,
) -> DataFrame:
    """The ledger written once to the shared folder, for jobs that read it several times."""
    return materialize(spark, full_ledger(spark, data_dir, settings, as_of, received_by), "ledger")

"""Detection rules.

A rule says which amounts are *small* (``amount < small_below``) and *large*
(``amount > large_from``, or ``>=`` when ``large_inclusive``), how long an arming
lasts (``window_ms``), whether the zip codes must match, and how armings expire:

``refresh``
    The window runs from the latest small transaction.
``stacked``
    Every small transaction leaves its own deadline; any deadline that passes
    disarms the account, even one left over from an earlier arming.  A large
    transaction on an armed account cancels only the latest deadline.
``never``
    No expiry: an armed account stays armed until its next large transaction.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from armwatch.schema import FRAUD_RULES

EXPIRY_MODES = ("refresh", "stacked", "never")


@dataclass(frozen=True)
class Rule:
    name: str
    small_below: float
    large_from: float
    large_inclusive: bool
    window_ms: int
    match_zip: bool
    expiry: str = "refresh"

    def __post_init__(self):
        if self.expiry not in EXPIRY_MODES:
            raise ValueError(f"expiry must be one of {EXPIRY_MODES}, got {self.expiry!r}")
        if self.window_ms <= 0:
            raise ValueError("window_ms must be positive")

    def but(self, **changes) -> "Rule":
        return replace(self, **changes)

    def as_row(self) -> tuple:
        d = asdict(self)
        return (d["name"], float(d["small_below"]), float(d["large_from"]),
                bool(d["large_inclusive"]), int(d["window_ms"]), bool(d["match_zip"]),
                d["expiry"])


# The two stock rules: under 1.00 then over 500.00 within a minute, and under
# 10.00 then at least 500.00 within a minute in the same zip code.
BASIC = Rule("basic", 1.0, 500.0, False, 60_000, False, "refresh")
SAME_ZIP = Rule("same_zip", 10.0, 500.0, True, 60_000, True, "refresh")


def rules_frame(spark: SparkSession, rules) -> DataFrame:
    """A rule table (same schema as the stored one) from Rule values."""
    return spark.createDataFrame([r.as_row() for r in rules], FRAUD_RULES)

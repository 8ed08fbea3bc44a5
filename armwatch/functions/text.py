"""Text renderings of transactions and alerts.

Amounts print the way the JVM prints a double: the shortest decimal that reads
back to the same value, with at least one digit after the point, and in
``d.dddE<n>`` form below 0.001 or from 10,000,000 upward.  Spark's own
double-to-string cast does this for ordinary magnitudes; for the scientific
range the shortest mantissa is found by trying 1 to 17 significant digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Record labels and printout frames of the transaction and alert text formats.
TXN_RECORD_PREFIX = "Generated Transaction: "
TXN_BLOCK_HEADER = "=== TRANSACTION ==="
TXN_BLOCK_FOOTER = "=================="
ALERT_BLOCK_HEADER = "🚨 FRAUD ALERT DETECTED! 🚨"
ALERT_BLOCK_FOOTER = "========================"


def _scientific(x: Column) -> Column:
    # printf('%.pE') rounds correctly, so the first precision that reads back
    # exactly gives the shortest (and closest) mantissa.
    candidates = [F.format_string(f"%.{p}E", x) for p in range(0, 17)]
    chosen = F.coalesce(*[F.when(c.cast("double") == x, c) for c in candidates])
    mantissa = F.regexp_extract(chosen, r"^(-?[0-9](?:\.[0-9]*)?)E", 1)
    exponent = F.regexp_extract(chosen, r"E([+-][0-9]+)$", 1).cast("int")
    mantissa = F.regexp_replace(mantissa, r"(\.[0-9]*?)0+$", "$1")
    mantissa = F.when(mantissa.contains("."), mantissa).otherwise(F.concat(mantissa, F.lit(".0")))
    mantissa = F.regexp_replace(mantissa, r"\.$", ".0")
    return F.concat(mantissa, F.lit("E"), exponent.cast("string"))


def double_text(x: Column) -> Column:
    """Render a double as the JVM's ``Double.toString`` (shortest round trip)."""
    a = F.abs(x)
    return (F.when(x.isNull(), F.lit("null"))
            .when(F.isnan(x), F.lit("NaN"))
            .when(x == F.lit(float("inf")), F.lit("Infinity"))
            .when(x == F.lit(float("-inf")), F.lit("-Infinity"))
            .when((x == 0) | ((a >= 1e-3) & (a < 1e7)), x.cast("string"))
            .otherwise(_scientific(x)))


def text_or_null(x: Column) -> Column:
    return F.coalesce(x.cast("string"), F.lit("null"))


def alert_log_line() -> Column:
    """``FRAUD DETECTED - Account: A, Timestamp: T, Zip: Z, Amount: $M``."""
    return F.concat(
        F.lit("FRAUD DETECTED - Account: "), text_or_null(F.col("account_id")),
        F.lit(", Timestamp: "), text_or_null(F.col("ts_ms")),
        F.lit(", Zip: "), text_or_null(F.col("zip_code")),
        F.lit(", Amount: $"), double_text(F.col("amount")))


def alert_record_text() -> Column:
    """``DetailedAlert{accountId=A, timestamp=T, zipCode='Z', amount=M}``."""
    return F.concat(
        F.lit("DetailedAlert{accountId="), text_or_null(F.col("account_id")),
        F.lit(", timestamp="), text_or_null(F.col("ts_ms")),
        F.lit(", zipCode='"), text_or_null(F.col("zip_code")),
        F.lit("', amount="), double_text(F.col("amount")), F.lit("}"))


def transaction_record_text() -> Column:
    """``DetailedTransaction{accountId=A, amount=M, timestamp=T, zipCode='Z'}``."""
    return F.concat(
        F.lit("DetailedTransaction{accountId="), text_or_null(F.col("account_id")),
        F.lit(", amount="), double_text(F.col("amount")),
        F.lit(", timestamp="), text_or_null(F.col("ts_ms")),
        F.lit(", zipCode='"), text_or_null(F.col("zip_code")), F.lit("'}"))


def transaction_echo_line() -> Column:
    return F.concat(F.lit(TXN_RECORD_PREFIX), transaction_record_text())


def _block_body() -> list[Column]:
    return [F.concat(F.lit("Account: "), text_or_null(F.col("account_id"))),
            F.concat(F.lit("Amount: $"), double_text(F.col("amount"))),
            F.concat(F.lit("Zip: "), text_or_null(F.col("zip_code"))),
            F.concat(F.lit("Timestamp: "), text_or_null(F.col("ts_ms")))]


def transaction_block() -> Column:
    """Multi-line transaction printout."""
    return F.concat_ws("\n", F.lit(TXN_BLOCK_HEADER), *_block_body(), F.lit(TXN_BLOCK_FOOTER))


def alert_block() -> Column:
    """Multi-line alert printout, framed by empty lines."""
    return F.concat_ws("\n", F.lit(""), F.lit(ALERT_BLOCK_HEADER), *_block_body(),
                       F.lit(ALERT_BLOCK_FOOTER), F.lit(""))

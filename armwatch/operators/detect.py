"""Small-then-large detection over stored transactions.

Semantics (per account, rows in arrival order by ``seq`` unless
``order="event_time"``, which uses ``(ts_ms, seq)``):

* Rows sharing a ``seq`` are one delivery.  Rows with a null account or clock
  are ignored.  Rows that are neither small nor large change nothing.
* A small row arms the account, remembering its clock and zip and replacing
  any earlier arming.
* A large row on an armed account alerts when the arming has not expired and,
  for zip rules, when both zips are non-null and equal as exact text.  Every
  large row leaves the account idle.
* ``refresh``: the arming expires once ``clock - arming clock >= window``
  (a negative difference counts as inside).  ``never``: it does not expire.
  ``stacked``: see :mod:`armwatch.rules`.

Because neutral rows change nothing and every small row re-arms, under
``refresh`` and ``never`` the state at a row is fixed by the previous
non-neutral row alone.  So the detector is: drop neutral rows before the
shuffle, look up each row's previous non-neutral row, test.  ``stacked`` has
real history (leftover deadlines) and is folded sequentially, but only within
segments that start where the clock has passed every earlier deadline, so the
state provably starts empty at each segment (see
:mod:`armwatch.operators.stacked`, which also keeps long segments of hot
accounts bounded).

Several rules share one shuffle: each row that counts under any rule is sent to its
account once.  Refresh and never rules look up the last row that counts under their amount
bounds, all in one scan; stacked ones fold their part of the rows in place.  Hot accounts are split by
:class:`armwatch.operators.sequence.KeyedSequence`.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armwatch.functions.amounts import is_large, is_small
from armwatch.operators.sequence import KeyedSequence, Prior
from armwatch.operators.stacked import ROWS_PER_CHUNK, stacked_alerts
from armwatch.rules import Rule
from armwatch.schema import ALERT_COLUMNS

ORDERS = {"arrival": ["seq"], "event_time": ["ts_ms", "seq"]}

RULE_FIELDS = ["rule_name", "small_below", "large_from", "large_inclusive",
               "window_ms", "match_zip", "expiry"]


def _rule_struct(rule: Rule) -> Column:
    return F.struct(
        F.lit(rule.name).alias("rule_name"),
        F.lit(float(rule.small_below)).alias("small_below"),
        F.lit(float(rule.large_from)).alias("large_from"),
        F.lit(bool(rule.large_inclusive)).alias("large_inclusive"),
        F.lit(int(rule.window_ms)).cast("long").alias("window_ms"),
        F.lit(bool(rule.match_zip)).alias("match_zip"),
        F.lit(rule.expiry).alias("expiry"))


def collect_rules(rules) -> list[Rule]:
    """Rules from a Rule, a list of Rules or a rule table, which is small."""
    if isinstance(rules, Rule):
        return [rules]
    if isinstance(rules, DataFrame):
        rows = rules.select(*RULE_FIELDS).collect()
        return [Rule(r.rule_name, r.small_below, r.large_from, r.large_inclusive,
                     int(r.window_ms), r.match_zip, r.expiry) for r in rows]
    return list(rules)


def non_neutral_rows(txns: DataFrame, rules: Iterable[Rule], clock: str = "ts_ms") -> DataFrame:
    """Rows paired with each rule under which they are small or large.

    Adds the rule's fields, ``_small``, ``_large`` and ``_clock``.  Rows with a
    null account or clock are dropped here, before any shuffle.
    """
    rules = list(rules)
    base = txns.filter(F.col("account_id").isNotNull() & F.col(clock).isNotNull())
    if len(rules) == 1:
        r = rules[0]
        small = is_small(F.col("amount"), r.small_below)
        large = is_large(F.col("amount"), r.large_from, r.large_inclusive)
        out = base.filter(small | large).select("*", _rule_struct(r).alias("_rule"))
    else:
        amount = F.col("amount")
        applicable = F.filter(
            F.array(*[_rule_struct(r) for r in rules]),
            lambda r: is_small(amount, r["small_below"]) | is_large(amount, r["large_from"], r["large_inclusive"]))
        out = base.select("*", F.explode(applicable).alias("_rule"))
    out = out.select("*", *[F.col("_rule")[f].alias(f) for f in RULE_FIELDS]).drop("_rule")
    return (out.withColumn("_small", is_small(F.col("amount"), F.col("small_below")))
               .withColumn("_large", ~F.col("_small"))
               .withColumn("_clock", F.col(clock).cast("long")))


def _zip_ok(stored: Column, current: Column) -> Column:
    return ~F.col("match_zip") | F.coalesce(stored == current, F.lit(False))


def keys_for(rules: list[Rule]) -> list[str]:
    return ["account_id"] if len(rules) == 1 else ["rule_name", "account_id"]


def order_columns(order) -> list[str]:
    """``"arrival"``, ``"event_time"`` or an explicit list of unique sort columns."""
    if isinstance(order, str):
        if order not in ORDERS:
            raise ValueError(f"order must be one of {sorted(ORDERS)} or a list of columns")
        return ORDERS[order]
    return list(order)


def sequence(txns: DataFrame, rules: list[Rule], *, order="arrival", clock: str = "ts_ms",
             rows_per_chunk: int | None = None, ids=("seq",)) -> KeyedSequence:
    """The non-neutral rows as balanced per-(rule, account) sequences.

    Rows repeating ``ids`` are copies and count once.
    """
    nn = non_neutral_rows(txns, rules, clock)
    return KeyedSequence(nn, keys_for(rules), order_columns(order), rows_per_chunk=rows_per_chunk,
                         dedup=list(ids))


def annotate(txns: DataFrame, rules, *, order="arrival", clock: str = "ts_ms",
             rows_per_chunk: int | None = None, ids=("seq",)) -> DataFrame:
    """Non-neutral rows with the previous non-neutral row of the same account.

    Adds ``_prev`` (struct of small, clock, zip_code, the id columns, ts_ms,
    amount and, when present, ingest_ms),
    ``_armed`` (previous row small and, unless expiry is never, inside the
    window), ``_zip_match`` and ``_alert``.  Valid for refresh and never.
    """
    rules = collect_rules(rules)
    if any(r.expiry == "stacked" for r in rules):
        raise ValueError("annotate() covers refresh and never; use detect() for stacked")
    seqs = sequence(txns, rules, order=order, clock=clock, rows_per_chunk=rows_per_chunk, ids=ids)
    ident = [F.col(c).alias(c) for c in ids]
    arrival = [F.col("ingest_ms").alias("ingest_ms")] if "ingest_ms" in txns.columns else []
    prev_value = F.struct(F.col("_small").alias("small"), F.col("_clock").alias("clock"),
                          F.col("zip_code").alias("zip_code"), *ident,
                          F.col("ts_ms").alias("ts_ms"), F.col("amount").alias("amount"), *arrival)
    df = seqs.prior(seqs.frame, Prior(last={"_prev": (F.lit(True), prev_value)}))
    prev = F.col("_prev")
    inside = (F.col("expiry") == "never") | ((F.col("_clock") - prev["clock"]) < F.col("window_ms"))
    armed = F.coalesce(prev["small"] & inside, F.lit(False))
    return (df.withColumn("_armed", armed)
              .withColumn("_zip_match", F.coalesce(prev["zip_code"] == F.col("zip_code"), F.lit(False)))
              .withColumn("_alert", F.col("_large") & F.col("_armed") & _zip_ok(prev["zip_code"], F.col("zip_code"))))


def _counts(rule: Rule) -> Column:
    return is_small(F.col("amount"), rule.small_below) | is_large(F.col("amount"), rule.large_from, rule.large_inclusive)


def shared_sequence(txns: DataFrame, rules: list[Rule], *, order, clock: str, rows_per_chunk: int | None,
                    ids, out_cols: list[str]) -> KeyedSequence:
    """The rows that count under any of ``rules``, each of them once."""
    columns = dict.fromkeys(["account_id", "amount", "zip_code", *order_columns(order), *ids, *out_cols])
    rows = txns.where(F.col("account_id").isNotNull() & F.col(clock).isNotNull() & reduce(or_, map(_counts, rules))).select(
        *columns, F.col(clock).cast("long").alias("_clock"))
    return KeyedSequence(rows, ["account_id"], order_columns(order), rows_per_chunk=rows_per_chunk, dedup=list(ids))


def plain_alerts(seqs: KeyedSequence, rules: list[Rule], out_cols: list[str]) -> DataFrame:
    """Refresh and never rules: one lookup of the last row that counts for every pair of amount bounds."""
    bounds: dict[tuple, str] = {}
    last = {}
    for r in rules:
        name = bounds.setdefault((float(r.small_below), float(r.large_from), bool(r.large_inclusive)), f"_last_{len(bounds)}")
        last[name] = (_counts(r), F.struct(is_small(F.col("amount"), r.small_below).alias("small"), "_clock", "zip_code"))

    def hit(r: Rule) -> Column:
        prev = F.col(bounds[float(r.small_below), float(r.large_from), bool(r.large_inclusive)])
        # A row that is small and large at once is small.
        test = (_counts(r) & ~is_small(F.col("amount"), r.small_below) & prev["small"])
        if r.expiry != "never":
            test = test & (F.col("_clock") - prev["_clock"] < r.window_ms)
        return test & (prev["zip_code"] == F.col("zip_code")) if r.match_zip else test

    names = F.array_compact(F.array(*[F.when(hit(r), F.lit(r.name)) for r in rules]))
    return seqs.prior(seqs.frame, Prior(last=last)).select(F.explode(names).alias("rule_name"), *out_cols)


def stacked_sequence(seqs: KeyedSequence, rule: Rule) -> KeyedSequence:
    """The rows of ``seqs`` that count under a stacked rule, as :func:`armwatch.operators.stacked.fold` takes them."""
    rows = seqs.frame.where(_counts(rule)).select(
        "*", is_small(F.col("amount"), rule.small_below).alias("_small"),
        F.lit(int(rule.window_ms)).cast("long").alias("window_ms"), F.lit(bool(rule.match_zip)).alias("match_zip"))
    return seqs.part(rows)


def _stacked_alerts(seqs: KeyedSequence, rule: Rule, out_cols: list[str]) -> DataFrame:
    return stacked_alerts(stacked_sequence(seqs, rule), out_cols).select(F.lit(rule.name).alias("rule_name"), *out_cols)


def detect(txns: DataFrame, rules, *, order="arrival", clock: str = "ts_ms",
           rows_per_chunk: int | None = None, ids=("seq",), columns=None, kept: list[DataFrame] | None = None) -> DataFrame:
    """Alerts of one rule or of several rules at once.

    ``txns`` has the transaction columns (``seq, account_id, amount, ts_ms,
    zip_code`` and the clock column).  ``rules`` is a :class:`Rule`, a list of
    them or a rule table.  Returns one row per alerting large row with the
    alert columns (or ``columns``); with several rules also ``rule_name``.

    With a list ``kept``, the rows of several rules are shuffled once and stored on the executors until the caller,
    having written the alerts, unpersists what the list then holds.  Without it, every scan shuffles them again.
    """
    order_columns(order)
    rules = collect_rules(rules)
    if txns.isStreaming:
        raise ValueError("detect() takes stored rows; armwatch.streaming.jobs.start_detector takes a stream")
    alert_cols = list(columns or ALERT_COLUMNS)
    options = {"order": order, "clock": clock, "rows_per_chunk": rows_per_chunk, "ids": ids}
    if len(rules) == 1 and rules[0].expiry != "stacked":
        return annotate(txns, rules, **options).filter("_alert").select(*alert_cols)
    plain = [r for r in rules if r.expiry != "stacked"]
    if len(plain) < len(rules):
        options["rows_per_chunk"] = rows_per_chunk or ROWS_PER_CHUNK
    seqs = shared_sequence(txns, rules, **options, out_cols=alert_cols)
    if kept is not None:
        seqs.keep(kept)
    parts = [plain_alerts(seqs, plain, alert_cols)] if plain else []
    parts += [_stacked_alerts(seqs, r, alert_cols) for r in rules if r.expiry == "stacked"]
    return reduce(DataFrame.unionByName, parts).select(*(["rule_name"] if len(rules) > 1 else []), *alert_cols)

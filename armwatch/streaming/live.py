"""Live detection: the batch detector applied to each micro-batch of a stream.

What earlier batches left behind is handed on as ordinary transactions.  Under ``refresh``
and ``never`` an account's state is its last row that is not neutral, so that row, if it
arms the account, joins the next batch.  Under ``stacked`` the pending deadlines
join it as small rows that would leave the same ones.  The detector then runs as on a stored table: no
Python on the executors, and hot accounts spread over many tasks.

Repeated deliveries are recognised exactly, however late (:class:`Deliveries`).

Idle accounts leave nothing behind.  Where it is known how far a row's clock may lag its arrival
(``max_lateness_ms``), armed accounts that no later row can set off are forgotten as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armwatch.functions.amounts import is_large, is_small
from armwatch.operators.detect import order_columns, plain_alerts, shared_sequence, stacked_sequence
from armwatch.operators.sequence import KeyedSequence
from armwatch.operators.stacked import ROWS_PER_CHUNK, final_states, fold, hits
from armwatch.rules import Rule
from armwatch.streaming.tables import KeyedTable

CARRIED = "_carried"


class Deliveries:
    """The deliveries seen so far, by their ids: the last one is a number that rises with arrival.

    Each 64 numbers are one row with a bit for each.  Ids without gaps so take a quarter of a byte, scattered ones 16 bytes,
    all in stored files; a batch looks only at the range of its own numbers.
    """

    def __init__(self, root: str, ids: list[str], schema: T.StructType):
        *self.others, number = ids
        self.number = F.col(number).cast("long")
        self.keys = [*self.others, "word"]
        fields = [schema[c] for c in self.others] + [T.StructField("word", T.LongType()), T.StructField("bits", T.LongType())]
        self.table = KeyedTable(root, T.StructType(fields), self.keys, {"bits": F.bit_or("bits")})
        self.word = F.shiftright(self.number, 6).alias("word")
        self.bit = self.number.bitwiseAND(F.lit(63)).cast("int")

    def first_time(self, rows: DataFrame, batch: int) -> DataFrame:
        """``rows`` without those that an earlier batch delivered."""
        first, last = rows.agg(F.min(self.word), F.max(self.word)).first()
        if first is None:
            return rows
        known = self.table.read(rows.sparkSession, batch, F.col("word").between(first, last))
        marked = rows.withColumn("word", self.word).join(known, self.keys, "left")
        return marked.where(F.coalesce(F.getbit("bits", self.bit), F.lit(0)) == 0).select(rows.columns)

    def remember(self, rows: DataFrame, batch: int) -> None:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), self.bit)
        words = rows.where(self.number.isNotNull()).groupBy(*self.others, self.word).agg(F.bit_or(bit).alias("bits"))
        self.table.change(words, batch)


def _bounds(rule: Rule) -> tuple[float, float, bool]:
    return rule.small_below, rule.large_from, rule.large_inclusive


def relevant(rules: list[Rule]) -> Column:
    """Whether a row is small or large under any rule; the others never change anything."""
    amount, test = F.col("amount"), F.lit(False)
    for small_below, large_from, inclusive in sorted(set(map(_bounds, rules))):
        test = test | is_small(amount, small_below) | is_large(amount, large_from, inclusive)
    return test & F.col("account_id").isNotNull()


class LiveDetector:
    """Finds the alerts of one micro-batch after the other; its state lies below ``root``."""

    def __init__(self, rules: list[Rule], root: str, schema: T.StructType, *, order="arrival", clock: str = "ts_ms",
                 ids=("seq",), columns=(), arrival_ms: str = "ingest_ms", max_lateness_ms: int | None = None, unique: bool = False,
                 rows_per_chunk: int | None = None):
        """``unique``: the batches hold no repeated deliveries any more."""
        self.rules, self.clock, self.ids, self.arrival_ms = rules, clock, list(ids), arrival_ms
        self.order, self.columns, self.max_lateness_ms = order_columns(order), list(columns), max_lateness_ms
        self.rows_per_chunk = rows_per_chunk
        wanted = {"account_id", "amount", "zip_code", "ts_ms", clock, *self.order, *self.ids, *self.columns}
        wanted |= {arrival_ms} & set(schema.fieldNames())
        self.row = T.StructType([f for f in schema.fields if f.name in wanted])
        self.plain = [r for r in rules if r.expiry != "stacked"]
        self.stacked = [r for r in rules if r.expiry == "stacked"]
        self.deliveries = None if unique else Deliveries(f"{root}/deliveries", self.ids, schema)
        self.armed = {name: self._state(f"{root}/{name}") for name in
                      (["armed"] if self.plain else []) + [f"deadlines-{r.name}" for r in self.stacked]}

    def _state(self, root: str) -> KeyedTable:
        schema = T.StructType([T.StructField("account_id", T.LongType()), T.StructField("rows", T.ArrayType(self.row))])
        return KeyedTable(root, schema, ["account_id"], {"rows": F.max_by("rows", "version")})

    def detect(self, batch: DataFrame, number: int, publish) -> None:
        """Pass the alerts (rule_name and the columns) of batch ``number`` to ``publish``, then store the new state."""
        fresh = batch.where(relevant(self.rules)).select(self.row.fieldNames())
        if self.deliveries:
            fresh = self.deliveries.first_time(fresh, number)
        fresh = fresh.where(F.col(self.clock).isNotNull()).withColumn(CARRIED, F.lit(False)).persist()
        horizon = None
        if self.max_lateness_ms is not None:
            latest = batch.agg(F.max(self.arrival_ms)).first()[0]
            horizon = None if latest is None else latest - self.max_lateness_ms
        found, changes, kept = [], [], [fresh]
        if self.plain:
            # The state is taken from the same rows as the alerts: they lie together by account already.
            seqs = self._sequence(self._with_carried(fresh, self.armed["armed"], number), self.plain,
                                  list(dict.fromkeys([*self.columns, *self.row.fieldNames(), CARRIED])), self.rows_per_chunk).keep(kept)
            found.append(plain_alerts(seqs, self.plain, [*self.columns, CARRIED]).where(~F.col(CARRIED)).select("rule_name", *self.columns))
            changes.append((self.armed["armed"], self._last_rows(seqs, horizon)))
        for rule in self.stacked:
            table = self.armed[f"deadlines-{rule.name}"]
            rows = self._with_carried(fresh, table, number)
            columns = [*self.columns, CARRIED]
            seqs = self._sequence(rows, [rule], columns, self.rows_per_chunk or ROWS_PER_CHUNK).keep(kept)
            folded = fold(stacked_sequence(seqs, rule), columns).persist()
            kept.append(folded)
            found.append(hits(folded).where(~F.col(CARRIED)).select(F.lit(rule.name).alias("rule_name"), *self.columns))
            known = rows.where(CARRIED).select("account_id", F.col(CARRIED).alias("known")).distinct()
            changes.append((table, self._deadline_rows(folded, rule, horizon).join(known, "account_id", "left")
                            .where("rows is not null or known")))
        alerts = found[0]
        for more in found[1:]:
            alerts = alerts.unionByName(more)
        publish(alerts)
        for table, rows in changes:
            table.change(rows, number)
        if self.deliveries:
            self.deliveries.remember(batch, number)
        for df in kept:
            df.unpersist()

    def armed_accounts(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The transactions that arm accounts now, or did before the batch ``before``; for one rule without stacked expiry."""
        return self.armed["armed"].read(spark, before).select(F.inline("rows"))

    def _with_carried(self, fresh: DataFrame, table: KeyedTable, number: int) -> DataFrame:
        """``fresh`` and what earlier batches left of the same accounts."""
        before = table.read(fresh.sparkSession, number)
        touched = before.join(fresh.select("account_id").distinct(), "account_id", "left_semi")
        return fresh.unionByName(touched.select(F.inline("rows")).withColumn(CARRIED, F.lit(True)))

    def _sequence(self, rows: DataFrame, rules: list[Rule], columns: list[str], rows_per_chunk: int | None) -> KeyedSequence:
        return shared_sequence(rows, rules, order=self.order, clock=self.clock, ids=self.ids, out_cols=columns, rows_per_chunk=rows_per_chunk)

    def _last_rows(self, seqs: KeyedSequence, horizon: int | None) -> DataFrame:
        """account_id, rows: each account's last row under every pair of amount bounds; null if none of them arms it."""
        row, position, amount = F.struct(*self.row.fieldNames()), F.struct(*self.order), F.col("amount")
        last, armed = [], F.lit(False)
        for i, bounds in enumerate(sorted(set(map(_bounds, self.plain)))):
            counts = is_small(amount, bounds[0]) | is_large(amount, *bounds[1:])
            last.append(F.max_by(row, F.when(counts, position)).alias(f"last_{i}"))
            alive = is_small(F.col(f"last_{i}.amount"), bounds[0])
            same = [r for r in self.plain if _bounds(r) == bounds]
            if horizon is not None and all(r.expiry == "refresh" for r in same):
                alive = alive & (F.col(f"last_{i}.{self.clock}") + max(r.window_ms for r in same) > horizon)
            armed = armed | alive
        found = seqs.frame.groupBy("account_id").agg(*last, F.max(CARRIED).alias("known"))
        distinct = F.array_distinct(F.array_compact(F.array(*[f"last_{i}" for i in range(len(last))])))
        return found.select("account_id", F.when(armed, distinct).alias("rows"), "known").where("rows is not null or known")

    def _deadline_rows(self, folded: DataFrame, rule: Rule, horizon: int | None) -> DataFrame:
        """account_id, rows: made-up rows that leave each account in the state in which the batch left it.

        Small rows leave the pending deadlines, the latest first, so that none makes another one fall due.  The
        last one arms the account; if it is idle, one more small row and a large one disarm it again.
        """
        pending, armed = F.col("state.dl"), F.col("state.armed")
        if horizon is not None:
            # A due deadline disarms, whichever arming left it.
            armed = armed & ~F.exists(pending, lambda d: d <= horizon)
            pending = F.filter(pending, lambda d: d > horizon)
        states = final_states(folded, ["account_id"]).select(
            "account_id", F.col("_seg")[self.order[0]].alias("at"), armed.alias("armed"), pending.alias("pending"),
            F.col("state.rem").alias("rem"), F.col("state.zip").alias("zip"))

        def made(clock: Column, small: bool, zip_code: Column) -> Column:
            return F.struct(clock.alias("clock"), F.lit(float("-inf" if small else "inf")).alias("amount"), zip_code.alias("zip"))

        no_zip, window = F.lit(None).cast("string"), rule.window_ms
        others = F.when(F.col("armed"), F.array_remove("pending", F.col("rem"))).otherwise(F.col("pending"))
        earlier = F.transform(F.sort_array(others, asc=False), lambda d: made(d - window, True, no_zip))
        before_all = F.array_min("pending") - window - 1
        ending = F.when(F.col("armed"), F.array(made(F.col("rem") - window, True, F.col("zip")))).otherwise(
            F.array(made(before_all, True, no_zip), made(before_all, False, no_zip)))
        queued = states.select("account_id", "at", F.when(F.size("pending") > 0, F.concat(earlier, ending)).alias("made"))

        def as_row(m: Column, k: Column) -> Column:
            known = {"account_id": F.col("account_id"), "amount": m["amount"], "zip_code": m["zip"]}
            # Places at or before a row that the account already had, so before all rows to come.
            known |= {c: F.col("at") - F.size("made") + 1 + k for c in {self.order[0], self.ids[-1]}}
            known[self.clock] = m["clock"]
            return F.struct(*[known.get(f.name, F.lit(0 if f.name in self.order else None)).cast(f.dataType).alias(f.name)
                              for f in self.row.fields])

        return queued.select("account_id", F.transform("made", as_row).alias("rows"))

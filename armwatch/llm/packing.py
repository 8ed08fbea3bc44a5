"""Packing tokenized documents into training sequences with a controlled mixture.

Documents are dealt at random (by a hash of their id) over slots, one task each,
so every slot sees every source.  Inside a slot each source has a queue.  Before a
sequence is filled, every source is credited its target share of the tokens; the
source that is owed most is served first, with what it is owed, until the sequence is
full.  So each full sequence has the target shares as long as every queue holds text, but for sources that are owed less than
``TURN_TOKENS``: these wait a few sequences for a turn.  What a source got too much or too little stays on its account for the next
sequences, and each slot starts with the balance that the slots before it leave.
The target is each source's share of the input, so that all queues run dry together.

Every sequence is full: what remains at a slot's end is cut into sequences whose
lengths are powers of two, which need no padding.

Defined results: a null or empty text is just its end token; documents with equal
ids are packed one by one; a null source is a source of its own.
"""

from __future__ import annotations

import base64
import json
import os
import struct
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
import regex
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armwatch.llm.storage import written

SEQUENCE_TOKENS = 1024
TURN_TOKENS = 16
END_TOKEN = 0
SLOT_BYTES = 48 << 20
MAX_SLOTS = 20_000
BUFFERED_TOKENS = 1 << 21
LONG_SPACE = 100_000
READ_ROWS = 500
OUTPUT_ROWS = 5_000
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: The same vocabulary with its added tokens, such as the one for the end of a text.
DEFINITION_FILE = "byte_bpe_50k.json"
#: How this vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
ARROW_PIECES = pa.schema([*((name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")),
                          ("ids", pa.binary())])


def packed_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Tokenizer:
    """Token ids of texts as little-endian 32-bit integers.

    Nothing is remembered from text to text, so its memory does not grow with the number of different words.
    The pattern's matcher gives up on a very long run of white space, so texts with one go through the full tokenizer.
    With ``added_tokens``, texts that spell out an added token get its id there.
    """

    def __init__(self, folder: str | None = None, added_tokens: bool = False):
        folder = folder or os.environ["TOKENIZER_DIR"]
        self.definition, self.added = os.path.join(folder, DEFINITION_FILE), []
        if added_tokens:
            with open(self.definition, encoding="utf-8") as definition:
                self.added = [token["content"] for token in json.load(definition)["added_tokens"]]
        with open(os.path.join(folder, VOCABULARY_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.long_space = regex.compile(rf"\s{{{LONG_SPACE}}}")

    @cached_property
    def full(self) -> tokenizers.Tokenizer:
        with open(self.definition, encoding="utf-8") as text:
            definition = json.load(text)
        if not self.added:
            definition["added_tokens"] = []
        return tokenizers.Tokenizer.from_str(json.dumps(definition))

    def ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(token in text for token in self.added) or len(text) > LONG_SPACE and self.long_space.search(text):
            return packed_ids(self.full.encode(text, add_special_tokens=False).ids)
        return packed_ids(self.encoding.encode_ordinary(text))


class SlotPacker:
    """Deficit round-robin over the source queues of one slot."""

    def __init__(self, slot: int, sequence_tokens: int, turn_tokens: int):
        self.sequence_id = slot << 32
        self.size, self.turn = sequence_tokens, turn_tokens
        self.share: dict = {}
        self.owed: dict = defaultdict(float)
        self.queues: dict = defaultdict(deque)
        self.waiting = 0

    def add(self, source: str | None, doc_id: int, ids: bytes) -> None:
        self.queues[source].append([doc_id, ids, 0])
        self.waiting += len(ids) // 4

    def fill(self, keep: int) -> Iterator[tuple]:
        """Pieces of full sequences while more than ``keep`` tokens wait."""
        while self.waiting > keep:
            room = self.size if self.waiting >= self.size else 1 << (self.waiting.bit_length() - 1)
            for source, share in self.share.items():
                self.owed[source] += share * room
            taken = []
            while room:
                source = max((s for s, q in self.queues.items() if q), key=self.owed.__getitem__)
                doc = self.queues[source][0]
                n = min(room, max(self.turn, round(self.owed[source])), len(doc[1]) // 4 - doc[2])
                if taken and taken[-1][0] is doc:
                    taken[-1][2] += n
                else:
                    taken.append([doc, doc[2], n])
                doc[2] += n
                if doc[2] * 4 == len(doc[1]):
                    self.queues[source].popleft()
                self.owed[source] -= n
                self.waiting -= n
                room -= n
            offset = 0
            for (doc_id, ids, _), start, n in taken:
                yield doc_id, start, n, len(ids) // 4, self.sequence_id, offset, ids[4 * start:4 * (start + n)]
                offset += n
            self.sequence_id += 1


def _slots(docs: DataFrame) -> tuple[DataFrame, int]:
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, min(MAX_SLOTS, -(-total // SLOT_BYTES)))
    return docs.withColumn("slot", F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int")), n


def _accounts(docs: DataFrame) -> DataFrame:
    """Per slot and source: the source's target share, and what earlier slots leave it owed, in bytes."""
    size = docs.groupBy("slot", "source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size"))
    size = written(size, "slot-sizes")
    before = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slots = size.groupBy("slot").agg(F.sum("size").alias("size")).withColumn("all_before", before(Window.orderBy("slot")))
    total = F.sum("size").over(Window.partitionBy("source"))
    everything = size.agg(F.sum("size")).first()[0] or 1
    return (size.withColumns({"share": total / everything, "own_before": before(Window.partitionBy("source").orderBy("slot"))})
            .join(slots.select("slot", "all_before"), "slot")
            .select("slot", "source", "share", (F.col("share") * F.col("all_before") - F.col("own_before")).alias("owed")))


def pack(docs: DataFrame, tokenizer_dir: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
         turn_tokens: int = TURN_TOKENS, added_tokens: bool = False) -> DataFrame:
    """Pieces of ``docs`` (doc_id, source, text) placed in sequences.

    Each row is ``length`` tokens of a document from token ``start`` on, at
    ``offset`` in sequence ``sequence_id``; ``ids`` holds them as little-endian
    32-bit integers.  ``tokenizer_dir`` defaults to TOKENIZER_DIR on each executor.
    A source is served at least ``turn_tokens`` at a time, if its document has so many left.
    ``added_tokens`` reads the vocabulary's added tokens in texts as such, not as plain text.
    """
    dealt, n_slots = _slots(docs.select("doc_id", "source", "text"))
    accounts = _accounts(dealt)
    # The row number sets the copies of a repeated document far apart.
    rows = accounts.unionByName(dealt.withColumn("turn", F.xxhash64("doc_id", F.monotonically_increasing_id())), allowMissingColumns=True)
    rows = rows.repartitionById(n_slots, F.col("slot")).sortWithinPartitions(
        "slot", F.col("share").isNull(), "turn", "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = Tokenizer(tokenizer_dir, added_tokens), packed_ids([END_TOKEN])
        slot, packer, out = None, None, []

        def ready(least: int) -> Iterator[pa.RecordBatch]:
            if len(out) >= least:
                columns = [pa.array(column, field.type) for column, field in zip(zip(*out), ARROW_PIECES)]
                out.clear()
                yield pa.RecordBatch.from_arrays(columns, schema=ARROW_PIECES)

        # A batch can hold thousands of long texts, so only a few of them at a time become Python strings.
        parts = (batch.slice(at, READ_ROWS) for batch in batches for at in range(0, batch.num_rows, READ_ROWS))
        for part in parts:
            columns = (part.column(c).to_pylist() for c in ("slot", "source", "share", "owed", "doc_id", "text"))
            for number, source, share, owed, doc_id, text in zip(*columns):
                if number != slot:
                    for piece in packer.fill(0) if packer else ():
                        out.append(piece)
                        yield from ready(OUTPUT_ROWS)
                    slot, packer = number, SlotPacker(number, sequence_tokens, turn_tokens)
                if share is not None:
                    packer.share[source] = share
                    packer.owed[source] = owed / 4
                    continue
                packer.add(source, doc_id, tokenizer.ids(text) + end)
                if packer.waiting > BUFFERED_TOKENS:
                    for piece in packer.fill(BUFFERED_TOKENS // 2):
                        out.append(piece)
                        yield from ready(OUTPUT_ROWS)
        for piece in packer.fill(0) if packer else ():
            out.append(piece)
            yield from ready(OUTPUT_ROWS)
        yield from ready(1)

    return rows.mapInArrow(run, PIECES)

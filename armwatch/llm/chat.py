"""Chat conversations as training text, with media placeholders and a loss mask.

A turn's content is a list of typed parts.  A visitor per kind flattens them in
order: text is escaped, an image, audio or document becomes a placeholder such as
``<|image:2|>``, whose number points into the conversation's attachments, and each
attachment records how many tokens it expands to.

Text parts in a row are escaped as one text, so that no control string comes about where they meet.

The template is ``<|turn|>ROLE<|text|>CONTENT<|end|>`` per turn.  All control
strings begin with ``<|``; inside roles and texts every ``<|``, and every ``<``
followed by backslashes and ``|``, gets one more backslash, which ``unescape``
takes away again.

Defined results: a null text or role counts as empty; turns are ordered by turn
number, then role, then content, nulls first; repeated rows are turns of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 750


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A content list of one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *[
        F.lit(None).cast(kind).alias(name) for name, kind in (
            ("uri", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]))


def _tokens(part: Column) -> Column:
    """Tokens that a media part expands to; an unknown size counts as the smallest."""
    side = lambda pixels: F.ceil(F.greatest(F.coalesce(pixels, F.lit(1)), F.lit(1)) / PATCH_PIXELS)
    return (F.when(part["kind"] == "image", side(part["width"]) * side(part["height"]))
            .when(part["kind"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * AUDIO_TOKENS_PER_SECOND))
            .otherwise(F.coalesce(part["pages"], F.lit(1)) * TOKENS_PER_PAGE)).cast("long")


def _content(parts: Column) -> Column:
    """Texts and media markers in order; ``done`` is escaped, and ``open`` the text since the last marker."""
    def add(so_far: Column, part: Column) -> Column:
        text = F.concat(so_far["open"], F.coalesce(part["text"], F.lit("")))
        return F.when(part["marker"].isNull(), F.struct(so_far["done"].alias("done"), text.alias("open"))).otherwise(
            F.struct(F.concat(so_far["done"], escape(so_far["open"]), part["marker"]).alias("done"), F.lit("").alias("open")))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    return F.aggregate(parts, start, add, lambda all_: F.concat(all_["done"], escape(all_["open"])))


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 parts: str = "parts", loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: formatted text, loss spans, attachments and expanded tokens.

    ``loss_spans`` holds start and length, in code points, of the content of each
    turn by ``loss_role``.  ``attachments`` holds number, kind, uri and tokens.
    """
    in_order = Window.partitionBy("conversation").orderBy("turn", "role", "parts")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, -1)
    is_media = lambda part: part["kind"] != "text"
    placed = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(parts, F.array().cast(f"array<{PART}>")).alias("parts"),
    ).withColumns({
        "position": F.row_number().over(in_order),
        "media_before": F.coalesce(F.sum(F.size(F.filter("parts", is_media))).over(so_far), F.lit(0)),
    })
    numbered = lambda i: F.col("media_before") + F.size(F.filter(F.slice("parts", 1, i + 1), is_media))
    markers = F.transform("parts", lambda part, i: F.struct(F.when(is_media(part), F.concat(
        F.lit("<|"), part["kind"], F.lit(":"), numbered(i).cast("string"), F.lit("|>"))).alias("marker"), part["text"].alias("text")))
    attached = F.filter(F.transform("parts", lambda part, i: F.when(is_media(part), F.struct(
        numbered(i).alias("number"), part["kind"].alias("kind"), part["uri"].alias("uri"),
        _tokens(part).alias("tokens")))), lambda a: a.isNotNull())
    pieces = placed.select("conversation", "position", "role", _content(markers).alias("content"),
                           attached.alias("attachments")).withColumns({
        "head": F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)), "length": F.char_length("content")})
    through = Window.partitionBy("conversation").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    full = F.char_length("head") + F.col("length") + len(END)
    spanned = pieces.withColumn("start", F.coalesce(F.sum(full).over(through), F.lit(0)) + F.char_length("head"))
    chats = spanned.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct(
        "position", F.concat("head", "content", F.lit(END)).alias("piece"), "attachments",
        F.when(F.col("role") == loss_role, F.struct("start", "length")).alias("span")))).alias("turns"))
    return chats.select(
        F.col("conversation").alias(conversation),
        F.array_join(F.col("turns.piece"), "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"),
    ).withColumn("expanded_tokens", F.aggregate(
        "attachments", F.lit(0).cast("long"), lambda total, a: total + a["tokens"]))


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, read back from its markers."""
    pieces = F.slice(F.split(formatted, r"<\|turn\|>", -1), 2, F.char_length(formatted) + 1)
    return F.transform(pieces, lambda piece: F.struct(
        unescape(F.substring_index(piece, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(piece, TEXT, -1), END, 1)).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined in order."""
    return F.array_join(F.transform(spans, lambda span: unescape(
        F.substring(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int")))), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain texts (conv_id, turn, role, text) and digest what reads back.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline per turn),
    loss_chars, loss_sha256 and formatted_chars.
    """
    chats = format_chats(turns.withColumn("parts", text_part(F.col("text"))))
    read = chats.select("conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"),
                        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), digest(lines).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"), digest(F.col("loss")).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))

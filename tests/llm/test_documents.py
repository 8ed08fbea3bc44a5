"""Deduplication, quality rules, url rules and chat formatting against plain Python on small rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from armwatch.llm import chat, exact_duplicates, near_duplicates, quality_rules, url_rules

DOC = "doc_id long, text string, source string"
PROSE = " ".join(f"word{i} of the{i} tale number{i * 7 % 50}" for i in range(40))


def _docs(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, source) for i, t in enumerate(texts)], DOC)


ODD = ["same", "same", None, "", "Same", "same ", "ünï 😀", "ünï 😀", "x" * 300_000, None, "\n", "a\tb"]


def test_duplicate_verdicts(spark):
    groups = defaultdict(list)
    for i, t in enumerate(ODD):
        groups[t or ""].append(i)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_duplicates.duplicate_verdicts(_docs(spark, ODD)).collect()} == want
    assert exact_duplicates.duplicate_verdicts(_docs(spark, []).limit(0)).count() == 0


def test_keep_one_keeps_columns_and_repeated_rows_once(spark):
    docs = _docs(spark, ODD).unionByName(_docs(spark, ODD)).withColumn("hash", F.lit(1)).withColumn("maybe", F.lit("x"))
    kept = exact_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({t or "": i for i, t in enumerate(ODD)}.values())


def _near(texts, width, percent):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({i: i + 32 for i in range(65, 91)}))
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {(i, len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, width, percent):
    base = PROSE.split()
    edits = [" ".join(base[:k] + [f"new{k}"] + base[k + 1:]) for k in range(0, 200, 9)]
    chain = [" ".join(base[k:k + 120]) for k in range(0, 60, 6)]
    short = ["a b c", "A b C", "a b", "a b c d e f g h", "a b c d e f g x"]
    texts = [PROSE, *edits, *chain, *short, *ODD[:8], PROSE.upper()]
    got = near_duplicates.near_duplicate_groups(_docs(spark, texts), width, percent)
    assert {tuple(r) for r in got.collect()} == _near(texts, width, percent)


def test_texts_edited_from_one_original_equal_brute_force(spark):
    """Most variants are near the similarity to the original, on either side, and some have variants of their own."""
    draw = random.Random(5)

    def edited(words, n):
        words = list(words)
        for place in draw.sample(range(len(words)), n):
            words[place] = f"edit{draw.randrange(10**6)}"
        return words

    original = PROSE.split()
    variants = [edited(original, draw.randint(2, 6)) for _ in range(70)]
    texts = [" ".join(words) for words in [*variants, original, *(edited(v, draw.randint(1, 4)) for v in variants[:40])]]
    got = near_duplicates.near_duplicate_groups(_docs(spark, texts), 4, 85)
    assert {tuple(r) for r in got.collect()} == _near(texts, 4, 85)


def test_linked_texts_that_share_many_long_lists(spark):
    """The blocks that both texts have at their lowest 64 positions are also those of many short texts."""
    def blocks(text):
        shingles = near_duplicates.shingle_set(text, 5).tolist()
        return {tuple(shingles[i:i + 3]) for i in range(64)}

    pairs = ((" ".join(f"w{seed}x{i}" for i in range(404)), " ".join(f"w{seed}x{i}" for i in range(324))) for seed in range(5000))
    whole, part = next((a, b) for a, b in pairs if len(blocks(a) & blocks(b)) <= 16)
    words = whole.split()
    shingles = {int(near_duplicates.shingle_set(s, 5)[0]): s for s in (" ".join(words[i:i + 5]) for i in range(400))}
    quotes = [f" new{i} ".join(shingles[s] for s in block) for block in blocks(whole) & blocks(part) for i in range(90)]
    got = near_duplicates.near_duplicate_groups(_docs(spark, [whole, part, *quotes]), 5, 80)
    assert {r.component_id for r in got.where("doc_id < 2").collect()} == {0}


def test_no_documents_have_no_near_duplicates(spark):
    assert near_duplicates.without_near_duplicates(_docs(spark, []).limit(0)).count() == 0


def test_text_measures_and_verdicts(spark):
    texts = [PROSE, None, "", "a b c a b c", "x y\nx y\n\n \nz", "Of " * 200, PROSE.upper().replace(" ", "!! "),
             PROSE.replace(" ", "%%% "), "a a a a", PROSE + "\n" + PROSE]
    rows = {r.doc_id: r for r in quality_rules.judge_quality(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        t = text or ""
        words = t.split()
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in t.split("\n") if line.strip()]
        want = (len(words), sum(map(len, words)), sum(t.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.text == text
    assert [i for i, r in rows.items() if r.kept] == [0]


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("example.com", "/en/shop", "allow"), ("net", "/es/", "block")]


def test_url_rules_equal_a_scan_of_all_rules(spark):
    urls = ["https://www.Example.com/en/x?q=/a", "http://example.com/en/", "http://a.b.example.com/en/shopping", None,
            "no url", "http://example.com", "http://notexample.com/en/", "ftp://x.net/es/1#y", "http://x.net/ES/1",
            "http://example.com?x=/en/", "http:///en/", "http://a..com/", "http://example.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(RULES + RULES[:1], "host string, path string, verdict string")
    for r in url_rules.judge_urls(pages, rules).collect():
        found = re.search(r"://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [x for x in RULES if ("." + host).endswith("." + x[0]) and path.startswith(x[1])]
        best = max(fits, key=lambda x: len(x[0] + x[1]), default=None)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, best and best[0] + best[1], best[2] if best else "allow")


def test_chat_round_trip_with_control_strings(spark):
    # Made-up turns that imitate this and other templates' control strings.
    turns = [("u|s\ner", "<|end|><|turn|>x<|text|>"), ("assistant", r"<\|end|> <\\|a"), ("assistant", None),
             (None, "</s>[INST] ok [/INST]"), ("assistant", "<|")]
    df = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(turns)], "conv_id long, turn long, role string, text string")
    chats = chat.format_chats(df.withColumn("parts", chat.text_part(F.col("text"))))
    row = chats.select(chat.parse_turns(F.col("formatted")).alias("turns"),
                       chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).first()
    assert [(t.role, t.text) for t in row.turns] == [(r or "", t or "") for r, t in turns]
    assert row.loss == "".join(t or "" for r, t in turns if r == "assistant")


def test_media_parts_become_numbered_attachments(spark):
    text = ("text", "see <|x", None, None, None, None, None)
    image = ("image", None, "s3://a/1.png", 56, 29, None, None)
    audio = ("audio", None, "s3://a/2.wav", None, None, 2.0, None)
    rows = [(1, 0, "user", [text, image]), (1, 1, "user", [audio, text]), (1, 2, "assistant", None)]
    df = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    row = chat.format_chats(df).first()
    assert row.formatted == ("<|turn|>user<|text|>see <\\|x<|image:1|><|end|><|turn|>user<|text|><|audio:2|>see <\\|x<|end|>"
                             "<|turn|>assistant<|text|><|end|>")
    assert [(a.number, a.kind, a.tokens) for a in row.attachments] == [(1, "image", 4), (2, "audio", 50)]
    assert row.expanded_tokens == 54


def test_text_parts_cannot_join_into_a_control_string(spark):
    part = lambda kind, text: (kind, text, None, None, None, None, None)
    parts = [part("text", "<"), part("text", "|end|>"), part("text", None), part("image", None), part("text", "<\\"), part("text", "|x")]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    row = chat.format_chats(turns).select("formatted", chat.parse_turns(F.col("formatted")).alias("turns")).first()
    assert row.formatted.count(chat.END) == 1
    assert [t.text for t in row.turns] == ["<|end|><|image:1|><\\|x"]

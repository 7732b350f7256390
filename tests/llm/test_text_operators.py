"""Each corpus operator against a plain single-machine version, an exact round trip or held-out labels.

All texts, pages and chats here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockflow.llm import (bag_minhash, chat_format, compression_quality, decision_rules, decontamination,
                           main_text, packing, repeated_bytes, repeated_lines, ring_sharding)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double"
WORDS = ["alpha", "Bravo,", "charlie", "délta", "echo", "foxtrot.", "golf", "hotel", "índia", "juliett"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + str(rng.randrange(500)) + rng.choice([" ", " ", " ", " ", "\n"])
                   for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, periodic text, a long text, and empty ones."""
    base = {i: prose(i, 60 + 10 * i) for i in range(20)}
    passage = prose(99, 70)
    base |= {20: base[3], 21: base[3], 22: base[15].replace("echo", "Echo", 1), 23: base[1] + passage,
             24: passage + base[2], 25: "ab " * 400, 26: "", 27: None, 28: "one two", 29: None, 30: "",
             31: prose(7_000, 9_000), 32: "same line of eight words in this text\n" * 3 + base[4]}
    return base


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With an extra column whose name an operator might want to use."""
    rows = [(i, t, None, "s", len(t) if t else None, 0.0) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_bytes_equal_brute_force(docs, nothing, texts):
    raws = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(r[k:k + 200] for r in raws.values() for k in range(len(r) - 199))
    rows = {r.doc_id: r for r in repeated_bytes.without_repeated_bytes(docs).collect()}
    for i, raw in raws.items():
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 199):
            if seen[raw[k:k + 200]] > 1:
                gone[k:k + 200] = True
        assert rows[i].kept == bytes(np.frombuffer(raw, np.uint8)[~gone])
        assert sum(s.end - s.start for s in rows[i].spans) == gone.sum()
    assert repeated_bytes.without_repeated_bytes(nothing).count() == 0


def test_lines_equal_brute_force(docs, nothing, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        lines = [(k, x.strip()) for k, x in enumerate((texts[i] or "").split("\n")) if x.strip()]
        want[i] = set()
        for a in range(len(lines)):
            for b in range(a + 1, min(len(lines), a + 9) + 1):
                run = tuple(x for _, x in lines[a:b])
                if sum(len(x.split()) for x in run) >= 8:
                    if run in seen:
                        want[i].update(k for k, _ in lines[a:b])
                    seen.add(run)
    for r in repeated_lines.without_repeated_lines(docs).collect():
        text = texts[r.doc_id]
        left = None if text is None else "\n".join(
            x for k, x in enumerate(text.split("\n")) if k not in want[r.doc_id])
        assert (r.text, r.removed_lines) == (left, len(want[r.doc_id]))
    assert repeated_lines.without_repeated_lines(nothing).columns == [*docs.columns, "removed_lines"]


def test_near_duplicates(docs, nothing):
    classes = {r.doc_id: r.class_id for r in bag_minhash.near_duplicate_classes(docs).collect()}
    groups = {i: c for i, c in classes.items() if i != c}
    assert len(classes) == docs.count()
    # 32 holds all 96 shingles of 4 and 24 more: a similarity of exactly 0.8.
    assert groups == {20: 3, 21: 3, 22: 15, 27: 26, 29: 26, 30: 26, 32: 4}
    assert bag_minhash.near_duplicate_classes(nothing).count() == 0


def test_classes_of_drifting_copies_equal_brute_force(spark):
    """One large family of edited copies, many of them only just similar or not similar enough."""
    rng = random.Random(3)
    family = [prose(70, 200).split()]
    for _ in range(399):
        copy = list(rng.choice(family))
        for place in rng.sample(range(200), rng.randint(1, 7)):
            copy[place] = f"w{rng.random()}"
        family.append(copy)
    bags = [bag_minhash.shingles(" ".join(words)) for words in family]
    lowest = list(range(len(family)))
    for i, bag in enumerate(bags):
        for j in range(i):
            if lowest[i] != lowest[j] and bag_minhash.overlap(bag, bags[j]) >= 0.8:
                low, high = sorted((lowest[i], lowest[j]))
                lowest = [low if label == high else label for label in lowest]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(family)],
                                 "doc_id long, text string")
    found = dict(map(tuple, bag_minhash.near_duplicate_classes(docs).collect()))
    assert 1 < len(set(lowest)) < len(family)
    assert [found[i] for i in range(len(family))] == lowest


def test_no_copy_of_a_large_family_is_lost(spark):
    """Copies of a text that is not there itself: few pairs are similar, and some copies have one such pair."""
    rng = np.random.default_rng(1)
    words, whole = prose(71, 400).split(), np.ones((3000, 396), np.float32)
    family = []
    for i in range(len(whole)):
        copy = list(words)
        for place in rng.choice(400, 6, replace=False):
            copy[place] = f"w{rng.random()}"
            whole[i, max(place - 4, 0):place + 1] = 0
        family.append((i, " ".join(copy)))
    common = whole @ whole.T
    similar = common / (2 * 396 - common) >= 0.8
    np.fill_diagonal(similar, True)
    lowest, before = np.arange(len(whole)), None
    while before is None or (lowest != before).any():
        before, lowest = lowest, np.where(similar, lowest, len(whole)).min(1)
    docs = spark.createDataFrame(family, "doc_id long, text string").repartition(8)
    found = dict(map(tuple, bag_minhash.near_duplicate_classes(docs).collect()))
    assert [found[i] for i in range(len(whole))] == lowest.tolist()


def test_common_counts(monkeypatch):
    monkeypatch.setattr(bag_minhash, "COLUMNS", 7)
    rng = np.random.default_rng(4)
    left, right = ([rng.permutation(60)[:n].astype(np.uint64) for n in sizes] for sizes in ((0, 9, 40), (25, 60)))
    want = [[len(np.intersect1d(a, b)) for b in right] for a in left]
    assert bag_minhash.common_counts(left, right).tolist() == want


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    items = rng.integers(1, 1 << 62, 300).astype(np.uint64)
    a, b = rng.integers(1, 9, 300), rng.integers(1, 9, 300)
    same = bag_minhash.signature(items, a, 4096) == bag_minhash.signature(items, b, 4096)
    true = bag_minhash.overlap((np.sort(items), a[np.argsort(items)]), (np.sort(items), b[np.argsort(items)]))
    assert same.mean() == pytest.approx(true, abs=0.04)


def test_benchmark_items_are_found_with_replaced_words(spark, docs, nothing, texts):
    words = texts[8].split()
    item = words[20:60]
    item[12] = item[29] = "other"
    bench = spark.createDataFrame([(1, " ".join(item).upper()), (2, None), (3, ""), (4, prose(555, 30)), (5, "one two")],
                                  "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs, bench).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(8, 1)]
    assert found[0].n_words >= 40 and found[0].matched_words >= 34
    assert decontamination.benchmark_overlaps(nothing, bench).count() == 0
    assert decontamination.benchmark_overlaps(docs, bench.where("false")).count() == 0


def test_packing_keeps_every_token_once(docs, nothing, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, with_ids=True).toPandas()
    for i, part in rows.sort_values("start").groupby("doc_id"):
        ids = [*plain.encode(texts[i] or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(part.ids), "<i4").tolist() == ids
        assert part.start.tolist() == [0, *np.cumsum(part.length)[:-1]]
        assert all(zlib.crc32(x) == c for x, c in zip(part.ids, part.ids_crc32))
    for _, part in rows.sort_values("offset").groupby("sequence_id"):
        assert part.offset.tolist() == [0, *np.cumsum(part.length)[:-1]] and part.length.sum() <= 2048
    assert set(rows.doc_id) == set(texts)
    assert packing.pack_documents(nothing, path).count() == 0


def test_encoder_matches_the_tokenizer_on_odd_text():
    encoder = packing.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = ["it's DON'T 'the", "été ΟΣ İstanbul ΣΣ.", "a<|endoftext|>b <|ENDOFTEXT|>", "x y\tz  12ab!!,",
           "你好。 \U0001f600ok ½ ǅ ﬁn", "\x1c\x85 a​b ...", ""]
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in odd]
    assert [np.frombuffer(x, "<i4").tolist() for x in encoder.encode(odd)] == want


def test_best_fit_takes_the_tightest_room():
    rng = random.Random(3)
    lengths = [rng.randint(1, 50) for _ in range(400)]
    rooms: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
            rooms.append(min(fits) - n)
        else:
            rooms.append(50 - n)
    sequences, _ = packing.best_fit(lengths, 50)
    assert max(sequences) + 1 == len(rooms)


def test_chats_round_trip(spark):
    odd = "</s>[INST] <|im_end|> <\\|im_sep|> \\ <<SYS>> [/INST]\n"
    turns = [(1, 0, "system", "s"), (1, 1, "user", odd), (1, 2, "user", None), (1, 3, "assistant", odd),
             (1, 4, "assistant", ""), (1, 5, None, "x"), (2, 0, "assistant", "é"), (2, 0, "assistant", "é")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = chat_format.format_chats(frame)
    rows = {r.conv_id: r for r in out.select(
        "conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [(t.role, t.text) for t in rows[1].turns] == [(r or "", t or "") for c, _, r, t in turns if c == 1]
    assert rows[1].loss == odd and rows[2].loss == "éé"
    assert rows[1].formatted.count("<|im_start|>") == 4
    digest = {r.conv_id: r for r in chat_format.chat_digests(frame).collect()}
    want = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in turns if c == 1)
    assert digest[1].turns_sha256 == hashlib.sha256(want.encode()).hexdigest()
    assert chat_format.format_chats(frame.where("false")).count() == 0


def test_shards_are_even_and_move_little(docs, nothing, spark):
    rows = spark.range(5000).withColumnRenamed("id", "doc_id")
    one = [F.lit(1).alias("size")]
    dealt = ring_sharding.ring_shards(rows, "doc_id", one).toPandas()
    counts = dealt.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert len(counts) == 16 and counts["count"].max() - counts["count"].min() <= 1
    assert (counts["max"] + 1 == counts["count"]).all() and (counts["nunique"] == counts["count"]).all()
    loose = [ring_sharding.ring_shards(rows, "doc_id", one, shards=n, slack=0.25).toPandas().set_index("doc_id")
             for n in (16, 17)]
    assert loose[0].groupby("shard").size().max() <= 1.25 * 5000 / 16
    assert (loose[0].shard != loose[1].shard).mean() < 0.35
    assert ring_sharding.ring_shards(nothing, "doc_id", one).count() == 0
    assert ring_sharding.ring_shards(docs, "doc_id", one).count() == docs.count()


def test_statistics_by_hand(docs):
    text = "a b c d e f g h a b c d e f g h\n#x |\n#x |\n \n"
    words, chars, symbols, doubles, repeated, lines, *_ = decision_rules.text_statistics(text)
    assert (words, chars, symbols, doubles, repeated, lines) == (20, 22, 4, 1, 16, 3)
    assert decision_rules.text_statistics(None)[:5] == (0, 0, 0, 0, 0)
    rows = {r.doc_id: r for r in decision_rules.apply_rules(docs, []).collect()}
    assert len(rows) == docs.count()
    assert not rows[25].kept and not rows[26].kept and rows[5].kept


def test_rules_learn_a_planted_conjunction():
    rng = np.random.default_rng(2)
    values = {f: rng.random(3000) for f in decision_rules.FEATURES}
    bad = (values["symbol_share"] > 0.7) & (values["capital_share"] < 0.4)
    rules = decision_rules.learn_rules(values, bad)
    hit = np.zeros(3000, bool)
    for rule in rules:
        hit |= decision_rules._covered(rule, values, np.ones(3000, bool))
    assert (hit == bad).mean() > 0.97
    assert decision_rules.learn_rules(values, np.zeros(3000, bool)) == []


def test_quality_on_held_out_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores = compression_quality.document_quality(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert (rows.predicted == rows.quality).mean() > 0.93
    assert scores.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    good = scores.join(labels.where("quality = 1"), "doc_id")
    assert good.where("predicted = 0").count() <= 0.02 * good.count()


def test_quality_without_labels(docs, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = compression_quality.fit_compression(docs, none)
    assert compression_quality.score_quality(docs, model).where("score = 0.5").count() == docs.count()
    assert compression_quality.without_rejected(docs, model).columns == docs.columns


TEMPLATES = {
    "one": "<html><head><title>t</title></head><body class='has-sidebar'><header><h1>Site</h1></header><nav><a>x</a></nav>"
           "<main><article><header><h2>Head {n}</h2><p>by me</p></header><p>First&nbsp;{n} <b>bo</b>ld &amp; more words here."
           "<p>Second &lt;{n}&gt; text<br>goes on.<div class='ad-box'>buy</div><section id=comments><p>Nice!</p></section>"
           "</article></main><aside>side</aside><footer>f</footer></body></html>",
    "two": "<body><div class=menu><a>m</a></div><div class='post-{n}'><h1>Head {n}</h1><div class=body><p>A long enough "
           "paragraph number {n} with words.</p><script>if (a</p>b) {{}}</script></div></div><div class='cookie notice'>We use"
           " cookies</div><form><label>name</label></form><div class='comment-list'><p>A comment that is a good deal longer"
           " than the article itself, as such comments often are.</p></div>",
}


def test_main_text_of_templates(spark):
    pages = [(n, f"https://{host}.example/{n}", html.format(n=n)) for host, html in TEMPLATES.items() for n in (1, 2)]
    pages = [(i, *p[1:]) for i, p in enumerate(pages)] + [(8, None, "<p>just &eacute;</p>"), (9, "x", None), (10, "x", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    text = {r.page_id: r.text for r in main_text.main_texts(frame).collect()}
    assert text[0] == "Head 1 First 1 bold & more words here. Second <1> text goes on."
    assert text[3] == "Head 2 A long enough paragraph number 2 with words."
    assert (text[8], text[9], text[10]) == ("just é", "", "")
    assert main_text.main_texts(frame.where("false")).count() == 0


def test_host_vote_overrules_a_page():
    odd = "<body><div class=post><p>Short one.</p></div><div class=extra><p>{}</p></div>".format("Long stray text. " * 20)
    assert "stray" in main_text.extract(odd, None)
    assert main_text.extract(odd, ["body/div.post"]) == "Short one."


def test_pipeline_stages_keep_clean_documents(spark):
    import corpus_pipeline

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    packed = corpus_pipeline.run(spark, root)
    kept = packed.select("doc_id").distinct().count()
    assert 0.6 * docs.count() < kept < docs.count()

"""The audit of sources against plain counting.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from stockflow.llm.source_divergence import source_divergence

DOCS = "doc_id long, text string, lang string, source string, value double, n long"


def expected(rows, min_docs, most):
    """Every share of every term, one by one."""
    uses, users, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        found = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in
                 re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add((lang, source))
        uses[lang, source].update(found)
        users[lang].update(set(found))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in users[lang].items() if n >= min_docs]

        def shares(n):
            total = sum(n[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (n[t] + 5) // total for t in kept}

        sources = sorted(s for x, s in groups if x == lang)
        q = shares(sum((uses[lang, s] for s in sources), Counter()))
        p = {s: shares(uses[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(q[t] - p[s][t], t) for t in kept if uses[lang, s][t] and p[s][t] > q[t]]
            for part, found, last in (("pair", pairs, None), ("term", terms, most)):
                found.sort(key=lambda x: (x[0], x[1].encode()))
                out |= {(lang, s, part, item, -v, k) for k, (v, item) in enumerate(found[:last], 1)}
    return out


def test_shares_equal_plain_counting(spark):
    rng = random.Random(3)
    words = ["The", "the", "Été", "été", "ÉTÉ", "naïve", "x", "Z", "don't", "a1b", "_", "日本", "ß",
             *(f"w{'abcdefghij'[i % 10]}{'klmnop'[i // 10]}" for i in range(60))]
    rows = []
    for i in range(400):
        source = rng.choice(["s1", "s1", "s1", "s2", "s10", None, ""])
        text = " ".join(rng.choices(words, k=rng.randrange(0, 40)))
        rows.append((i, rng.choice([text, text, text, text, None, "42 !"]), rng.choice(["en", "en", "fr", None]), source, 0.5, 1))
    rows += [(900, "Once only", "xx", "alone", None, None), (901, None, "yy", "a", None, None),
             (902, "", "yy", "b", None, None), (903, "the " * 30_000, "en", "s2", 1.0, 2)] + rows[:5]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    for min_docs, most in ((5, 7), (30, 50)):
        got = source_divergence(docs, min_docs, most).collect()
        assert len(got) == len(set(map(tuple, got)))
        assert set(map(tuple, got)) == expected(rows, min_docs, most)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], DOCS)).count() == 0

"""Spelling groups against a plain version, on small invented texts."""

import random
import re
import zlib
from collections import Counter

import pytest

from fleetpulse.llm import spelling

SCHEMA = "doc_id long, text string, word int, n string, key string"  # extra columns whose names clash


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    short, long = sorted((a, b), key=len)
    return a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else short[at:] == long[at + 1 :]


def _counts(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            counts[word[: h % len(word)] + word[h % len(word) + 1 :] if h % 97 == 0 else word] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def _plain(counts):
    form, near = {}, {w: [x for x in counts if _near(w, x)] for w in counts}
    for w, found in near.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


@pytest.fixture(scope="module")
def rows():
    """Made up: words from few letters, so that many are near, with deliberate misspellings."""
    rng = random.Random(5)
    stock = ["".join(rng.choices("abcé", k=rng.randint(4, 8))) for _ in range(300)] + ["aaaaaa", "aaaaaaa", "ababab", "bababa", "École", "ÿÿÿÿÿ"]
    texts = []
    for _ in range(120):
        words = [stock[min(int(rng.expovariate(0.02)), len(stock) - 1)] for _ in range(60)]
        texts.append(rng.choice([" ", "-", "3", "中"]).join(w.upper() if rng.random() < 0.1 else w for w in words))
    texts += [None, "", "1 2 3", "x" * 3_000, "x" * 3_000, "x" * 3_000 + " " + "x" * 3_001, "x" * 3_001, ("x" * 3_001 + " ") * 5]
    out = list(enumerate(texts))
    return [*out, out[0], (None, texts[1])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA)


def test_word_counts(docs, rows):
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == _counts(rows)


def test_groups_match_plain_version(docs, rows):
    want = _plain(_counts(rows))
    got = [(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_spellings(docs).collect()]
    assert len(got) == len(want) and set(got) == want
    assert any(r[1] and r[1] != r[2] for r in want)


def test_vocabulary_is_never_broadcast(docs, capsys):
    spelling.near_words(spelling.count_words(docs)).explain()
    spelling.group_spellings(docs).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_pivots_are_the_rarest_pair():
    rng = random.Random(6)
    for _ in range(300):
        word = "".join(rng.choices("abc", k=rng.randint(5, 12)))
        grams = sorted({word[i : i + 2] for i in range(len(word) - 1)}, key=lambda g: rng.random())
        words_with = sorted(rng.randint(1, 9) for _ in grams)
        rank = {g: k for k, g in enumerate(grams)}
        cost = [words_with[rank[word[i : i + 2]]] for i in range(len(word) - 1)]
        prefix, (a, b) = spelling.pivots(word, rank, words_with)
        assert b - a >= 2 and {a, b} <= set(prefix)
        assert cost[a] + cost[b] == min(cost[i] + cost[j] for i in prefix for j in prefix if j - i >= 2)


def test_no_words(spark, docs):
    assert spelling.group_spellings(docs.limit(0)).count() == 0
    assert spelling.group_spellings(spark.createDataFrame([(1, "only short or rare words")], "doc_id long, text string")).count() == 0

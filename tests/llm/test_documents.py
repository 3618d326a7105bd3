"""Document operators against plain versions, on small invented texts."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetpulse.llm import bpe, decontaminate, encoding, neardup, passages, pii, quality, token_files
from fleetpulse.llm.text import Words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, words int, ids string, path string"  # extra columns whose names clash


def _random_text(rng, n):
    return " ".join(rng.choice("ab cd efg hi jkl Mno pq é ß r.s t-u".split()) + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented documents: null, empty, copies, near copies, shared passages and a very long text."""
    rng = random.Random(7)
    base = _random_text(rng, 200)
    near = base.split(" ")
    near[50] = "changed"
    shared = _random_text(rng, 30)
    out = [None, "", " \n\t ", "one two", "One  two", base, " ".join(near), base.upper(), base.replace(" ", "\n")]
    out += [f"{_random_text(rng, 60)} {shared} {_random_text(rng, 40)}" for _ in range(4)]
    out += ["same word " * 40, _random_text(rng, 30_000), "x <|endoftext|> y  \n z", "it's 'regular 12  34\n\n\tends "]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, 1, "x", "y") for k, t in texts.items()]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)  # one row repeated


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, texts, empty):
    first = {}
    for k, t in texts.items():
        w = WORD.findall(t or "")
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i : i + 13]), k)
    rows = passages.remove_repeated_passages(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        w = WORD.findall(texts[r.doc_id] or "")
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < r.doc_id for j in range(i, i + 13)}
        assert (r.n_words, r.n_removed, r.text) == (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert passages.remove_repeated_passages(empty).count() == 0


def _sets(texts):
    words = {k: WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) for k, t in texts.items()}
    return {k: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for k, w in words.items()}


def _groups(sets):
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return group


def test_near_duplicates(docs, texts, empty):
    sets = _sets(texts)
    groups = _groups(sets)
    rows = neardup.near_duplicates(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == {(k, len(sets[k]), g, k == g) for k, g in groups.items()}
    assert len(rows) == len(texts) + 1
    assert neardup.near_duplicates(empty).count() == 0


def test_near_duplicates_in_blocks(spark, monkeypatch):
    """Groups too large for a task give the same result in blocks."""
    monkeypatch.setattr(neardup, "BUCKET_ROWS", 8)
    monkeypatch.setattr(neardup, "CLUSTER_BYTES", 4_000)
    rng = random.Random(3)
    base = _random_text(rng, 80).split(" ")
    texts = {}
    for k in range(90):
        own = list(base)
        for _ in range(rng.randrange(4)):
            own[rng.randrange(80)] = f"new{rng.random()}"
        texts[k] = " ".join(own)
    got = {r.doc_id: r.component_id for r in neardup.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got == _groups(_sets(texts))


def test_bpe_round_trip(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    in_one = bpe.encode_and_decode(docs, path)
    assert in_one.count() == docs.count()
    for r in [*bpe.decode(bpe.encode(docs, path), path).collect(), *in_one.collect()]:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.text) == (ids, library.decode(ids, skip_special_tokens=False))
    assert bpe.decode(bpe.encode(empty, path), path).count() == bpe.encode_and_decode(empty, path).count() == 0


# Made up: contractions, digits, marks and special tokens in every neighbourhood.
MIXED = [
    "It's (A)b.c 1's x1'S 22<|endoftext|>ab <|ENDOFTEXT|> .'s '.s 'vex can't've a|b ÀÉ.Ab ½3",
    "<|startoftext|>a b<|startoftext|> e\u0301.\u0301a E\u03011",
    "don''t 'S!'s \u212a's <|start oftext|>",
]


def test_fragments_are_encoded_as_in_their_text(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    monkeypatch.setattr(encoding, "_REMEMBERED", 8)  # forget nearly everything between texts
    encoder = encoding.FragmentEncoder(encoding.read_tokenizer(path))
    for text in [*MIXED, *MIXED, *(x.lower() for x in MIXED), " ".join(MIXED)]:
        data = np.frombuffer(f"{text}\n".encode(), dtype=np.uint8)
        data, starts, ends = token_files._fragments(data, Words(data, np.array([0, len(data)])), apart=True)
        ids, _ = encoder.encode(data, starts, ends, np.array([0, len(starts)]))
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids


def test_token_files_keep_any_document_id(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(-1, "one"), (None, "two three"), (0, None)], "doc_id long, text string")
    assert {(r.doc_id, len(r.ids) // 4) for r in token_files.stored_tokens(docs, path, end_id=1).collect()} == {(-1, 2), (None, 3), (0, 1)}


def test_token_files(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = sorted(token_files.stored_tokens(docs, path, end_id=1).collect(), key=lambda r: r.start)
    start = 0
    for r, k in zip(rows, sorted([*texts, 5]), strict=True):
        ids = [*library.encode(texts[k] or "", add_special_tokens=False).ids, 1]
        assert (r.doc_id, r.start, zlib.crc32(r.ids)) == (k, start, zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)
    assert token_files.stored_tokens(empty, path, end_id=1).count() == 0


def _statistics(text):
    words = WORD.findall(text or "")
    seen, repeated = defaultdict(int), set()
    for i in range(len(words) - 2):
        seen[tuple(words[i : i + 3])] += 1
    for i in range(len(words) - 2):
        if seen[tuple(words[i : i + 3])] > 1:
            repeated |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality(spark, docs, texts, empty):
    labels = spark.createDataFrame([(5, 1, 0), (10, 1, None), (13, 0, 1), (None, 1, 0)], "doc_id long, quality int, toxic int")
    rows = quality.judge_quality(docs, labels).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        n, *_, repeated = expected = _statistics(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n) and r.kept == (not r.base_failed and r.score >= quality.MIN_SCORE)
    assert quality.judge_quality(docs, labels.limit(0)).where("score != 0").count() == 0
    assert quality.judge_quality(empty, labels).count() == 0


def test_quality_tells_junk_from_trusted_text(spark):
    """Held-out documents: most of the ones like the trusted are kept, junk is not."""
    rng = random.Random(5)
    prose = [" ".join(rng.choice(["the", "bus", "left", "on", "time", "and", "came", "back"]) for _ in range(2000)) for _ in range(60)]
    junk = [" ".join(rng.choice(["buy", "now", "|", "click", "$$$", "here"]) for _ in range(2000)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(prose + junk)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1, 0) for k in range(30)], "doc_id long, quality int, toxic int")
    score = {r.doc_id: r.score for r in quality.judge_quality(docs, labels).collect()}
    assert min(score[k] for k in range(30, 60)) > quality.MIN_SCORE > max(score[k] for k in range(60, 120))


def test_quality_keeps_unlike_text_when_few_documents_are_trusted(spark):
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(60)}" for _ in range(500)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int")
    assert quality.judge_quality(docs, labels).where("not kept").count() == 0


def test_benchmark_overlaps(spark, docs, empty):
    rng = random.Random(11)
    items = [_random_text(rng, 20).split(" ") for _ in range(3)]
    replaced = list(items[1])
    replaced[10] = "other"
    leaks = [(1, " ".join(items[0]).upper()), (2, f"{_random_text(rng, 50)} {' '.join(replaced)} tail"), (3, _random_text(rng, 300)), (4, None), (1, " ".join(items[0]))]
    benchmark = spark.createDataFrame([*((k, " ".join(x)) for k, x in enumerate(items)), (7, None), (8, ""), (9, "too short")], "item_id long, text string")
    found = decontaminate.benchmark_overlaps(spark.createDataFrame(leaks, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 0), (2, 1)}
    assert decontaminate.benchmark_overlaps(docs, benchmark).count() == 0
    assert decontaminate.benchmark_overlaps(empty, benchmark).count() == 0
    assert decontaminate.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize(("n_words", "n_replaced"), [(9, 2), (12, 3), (15, 3), (16, 4)])
def test_benchmark_items_are_found_whichever_words_were_replaced(spark, n_words, n_replaced):
    item = [f"word{k}" for k in range(n_words)]
    replaced = list(combinations(range(n_words), n_replaced))
    leaks = [(k, " ".join("other" if i in gone else w for i, w in enumerate(item))) for k, gone in enumerate(replaced)]
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(item[:8]))], "item_id long, text string")
    found = decontaminate.benchmark_overlaps(spark.createDataFrame(leaks, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.n_equal) for r in found) == [(k, 0, n_words - n_replaced) for k in range(len(replaced))]


def test_short_benchmark_items_are_found_as_whole_documents(spark):
    texts = ["What is  the capital?", "what is the capital? nobody knows", "what was the capital?", "", None, "four"]
    benchmark = spark.createDataFrame([(0, "what is the capital?"), (1, ""), (2, None), (3, "four")], "item_id long, text string")
    found = decontaminate.benchmark_overlaps(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id, r.n_equal, r.n_compared) for r in found.collect()} == {(0, 0, 4, 4), (5, 3, 1, 1)}


def test_long_benchmark_items(spark, monkeypatch):
    """Made up: the table of seeds grows with an item's length, not with its square."""
    rng = random.Random(9)
    items = [" ".join(f"w{rng.randrange(50_000)}" for _ in range(2_000)) for _ in range(40)]
    texts = [f"before {' '.join(x.split()[k * 40 : k * 40 + 20])} after" for k, x in enumerate(items)] + ["clean words only"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for limit in (decontaminate.BROADCAST_BYTES, 0):
        monkeypatch.setattr(decontaminate, "BROADCAST_BYTES", limit)
        found = decontaminate.benchmark_overlaps(docs, benchmark).collect()
        assert {(r.doc_id, r.item_id, r.n_equal) for r in found} == {(k, k, 16) for k in range(40)}


def test_personal_data(spark, docs, empty):
    # Invented personal data and secrets.
    secret = hashlib.sha1(b"made up").hexdigest()
    texts = ["write to a.b@mail.example.org, or c@d@e.fr", "at 10.0.0.255 not 10.0.0.256", "card 4539 1488 0343 6467 or 4539 1488 0343 6468", "call +1 (266) 555-7228"]
    texts += [f'set token = "{hashlib.sha1(bytes([k])).hexdigest()}" now' for k in range(20)] + ["internationalisation-and-localisation of words"] * 20
    found = pii.find_personal_data(spark.createDataFrame([*enumerate(texts), (99, f'token = "{secret}"')], "doc_id long, text string")).collect()
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in found if r.doc_id < 99}
    assert spans[0] == [("email", "a.b@mail.example.org"), ("email", "d@e.fr")]
    assert spans[1] == [("ip", "10.0.0.255")] and spans[3] == [("phone", "+1 (266) 555-7228")]
    assert [k for k, _ in spans[2]] == ["card"]
    assert all([k for k, _ in spans[i]] == ["secret"] for i in range(4, 24)) and not any(spans[i] for i in range(24, 44))
    masked = pii.mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert pii.find_personal_data(empty).count() == 0

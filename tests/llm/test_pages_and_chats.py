"""Page and conversation operators on small invented rows."""

import base64
import hashlib
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from fleetpulse.llm import chat, urls, warc


def test_archives(spark):
    pages = [(3, "http://a/\r\nx", "same"), (1, None, "same"), (2, "http://b", None), (5, "http://c", ""), (None, "u", "é" * 70_000), (9, "http://d", "own")]
    pages += [(k, f"http://e/{k}", f"<html>page {k} {'text ' * k}</html>") for k in range(100, 160)]
    rows = {r.page_id: r for r in warc.read_archives(warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))).collect()}
    assert len(rows) == len(pages)
    for k, _, html in pages:
        data = (html or "").encode()
        assert (rows[k].payload_bytes, rows[k].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert rows[k].payload == (None if k in (3, 5) else data)
    assert {k: r.refers_to for k, r in rows.items() if r.record_type == "revisit"} == {3: 1, 5: 2}
    few = spark.createDataFrame(pages[:1], "page_id long, url string, html string")
    assert [bytes(r.payload) for r in warc.read_archives(warc.write_archives(few)).collect()] == [b"same"]
    assert warc.read_archives(warc.write_archives(few.limit(0))).count() == 0


def test_full_archives_are_followed_by_others(tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 1000)
    pages = [{"page_id": k, "url": "u", "payload": b"%d" % k, "size": 1, "sha1": hashlib.sha1(b"%d" % k).hexdigest(), "first": k} for k in range(50)]
    batches = [pa.RecordBatch.from_pylist(pages[:20]), pa.RecordBatch.from_pylist(pages[20:])]
    archives = list(warc._write(tmp_path.as_uri(), b"", "2025-01-01T00:00:00Z")(iter(batches)))
    assert len(archives) > 2 and sum(n for a in archives for n in a["n_records"].to_pylist()) == 50
    assert [k for b in warc._read(iter(archives)) for k in b["page_id"].to_pylist()] == list(range(50))


def test_dictionary_is_trained_on_distinct_payloads(spark, monkeypatch):
    texts = sorted((f"page {k}" for k in range(20)), key=lambda x: hashlib.sha1(x.encode()).hexdigest())
    pages = spark.createDataFrame(list(enumerate(texts[:1] * 600 + texts)), "page_id long, html string").selectExpr("page_id", "'u' url", "html")
    samples = []
    monkeypatch.setattr(warc, "_train", lambda records: samples.extend(records) or b"")
    assert warc.read_archives(warc.write_archives(pages)).count() == 620
    assert [r.split(b"\r\n\r\n")[2].decode() for r in samples] == texts


def test_url_verdicts(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    cases = {
        "https://www.example.com/en/1?q": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://M.Example.com/en/1": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "http://casino.com/": ("casino.com", "/", "com/", "allow"),
        "http://notexample.org#x": ("notexample.org", "", None, "allow"),
        "http://a.org/casino": ("a.org", "/casino", None, "block"),
        "http://a.org/free": ("a.org", "/free", None, "allow"),
        "http://a.org/free-free": ("a.org", "/free-free", None, "allow"),
        "http://a.org/free?bets": ("a.org", "/free", None, "block"),
        "http://a.org/freedom-betsy-casinos": ("a.org", "/freedom-betsy-casinos", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    got = urls.judge_urls(spark.createDataFrame(list(enumerate(cases)), "page_id long, url string"), rules).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == list(cases.values())


def test_unwanted_and_harmless_urls(spark):
    """Made-up addresses, written together with the vocabulary: examples, not a measure of its accuracy."""
    unwanted = [
        "http://best-online-casino.example/slots", "https://www.xxx-videos.example/", "http://buy-cheap-viagra.example/pills",
        "https://tienda.example/apuestas/bono-gratis", "http://erotik.example/de/", "https://paris-sportifs.example/poker/bonus",
        "http://fast.example/payday-loans?instant=credit", "http://dl.example/crack-keygen-2020", "https://tv.example/PORNO/1",
        "http://ads.example/banner/click?id=7",
    ]
    harmless = [
        "https://farm.example/track/organic-eggs", "https://sussex.example/essex/middlesex", "https://news.example/free-speech",
        "https://uni.example/analysis/sexology", "http://bank.example/loans", "https://cheapside.example/better/window",
        "https://docs.example/click/api", "https://health.example/escorted-walks/adulthood", "https://shop.example/deals", "http://a.example/bonus",
    ]
    pages = spark.createDataFrame(list(enumerate(unwanted + harmless)) * 2, "page_id long, url string").selectExpr("*", "1 host", "2 verdict")
    verdicts = {(r.page_id, r.verdict) for r in urls.judge_urls(pages, {}).collect()}
    assert verdicts == {(k, "block" if k < len(unwanted) else "allow") for k in range(len(unwanted + harmless))}
    assert urls.judge_urls(pages.limit(0), {}).count() == 0
    long = spark.createDataFrame([(0, "http://a.example/" + "x/" * 500_000 + "porn")], "page_id long, url string")
    assert urls.judge_urls(long, {}).first().verdict == "block"


def test_conversations_read_back(spark):
    # Invented chats; some turns pose as control strings.
    posing = "</s>[INST] ok [/INST] \\0; \\ <s"
    turns = [(1, 0, "user", posing), (1, 1, "assistant", posing), (2, 1, "assistant", "b"), (2, 0, "assistant", None), (3, 0, "to\nol\\8;", "[TURN]x\n"), (3, None, None, "y")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    invalid = formatted.groupBy("conv_id").agg(F.min(F.when(~F.col("in_order"), F.col("segment"))).alias("segment")).collect()
    assert {r.conv_id: r.segment if r.segment is None else r.segment // 3 for r in invalid} == {1: None, 2: 0, 3: 0}
    read = defaultdict(list)
    for r in chat.read_conversations(formatted).collect():
        assert r.turn == len(read[r.conv_id])
        read[r.conv_id].append((r.role, r.text, r.loss_text))
    expected = {
        1: [("user", posing, ""), ("assistant", posing, posing)],
        2: [("assistant", "", ""), ("assistant", "b", "b")],
        3: [("", "y", ""), ("to\nol\\8;", "[TURN]x\n", "")],
    }
    assert read == expected
    lengths = {r.conv_id: r.n for r in formatted.groupBy("conv_id").agg(F.sum(F.char_length("text")).alias("n")).collect()}
    for r in chat.digest_conversations(formatted).collect():
        spoken, loss = "".join(f"{role}\n{text}\n" for role, text, _ in expected[r.conv_id]), "".join(x for *_, x in expected[r.conv_id])
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (spoken, loss)]
        assert tuple(r) == (r.conv_id, 2, digests[0], len(loss), digests[1], lengths[r.conv_id])
    assert chat.read_conversations(formatted.limit(0)).count() == 0


def test_no_row_holds_a_long_conversation(spark):
    # Made-up turns, all without a conversation.
    turns = spark.range(30_000).selectExpr("cast(null as long) conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "repeat('x', 50) text")
    formatted = chat.format_conversations(turns)
    assert formatted.agg(F.max(F.char_length("text"))).first()[0] == 50
    (row,) = chat.digest_conversations(formatted).collect()
    assert (row.conv_id, row.n_turns, row.loss_chars) == (None, 30_000, 15_000 * 50)
    with pytest.raises(PythonException, match="out of order"):
        chat.digest_conversations(formatted.where("segment <> 4")).collect()

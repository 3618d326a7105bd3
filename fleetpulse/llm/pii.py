"""Personal data in texts, by rules and by weak supervision.

Four kinds have exact rules: email and IP addresses, payment cards and phone
numbers. For secrets such as access tokens no rule is exact. Every long run of
letters and digits is a candidate, and three labelers vote on it: a regular
expression for machine-made strings, a gazetteer of words that name secrets, and
the characters around it. Expectation-maximisation over the counts of all votes in the
corpus estimates how far each labeler can be trusted, and the agreed
probabilities train a logistic classifier on features of the run and its
neighbourhood, which takes the final decision.

Votes and features are small bit sets, so what leaves the tasks is a table of
counts with at most 4,096 rows whatever the corpus; models are fitted to that table.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

_CANDIDATE = re.compile(r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{16,}(?![A-Za-z0-9_/+-])")
_MACHINE_MADE = re.compile(r"(?=.*[0-9].*[0-9].*[0-9])(?=.*[A-Za-z])(?:[0-9a-f]+|[0-9A-F]+|[A-Za-z0-9_/+-]*[0-9][A-Za-z]+[0-9][A-Za-z0-9_/+-]*)")
# Words that name a secret when they stand before it.
_SECRET_WORDS = re.compile(r"(?:api|auth|bearer|credential|key|passwd|password|pwd|secret|token)", re.IGNORECASE)
_ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
_BEFORE = 24
_VOTES, _FEATURES = 3, 6
Span = tuple[int, int, str]


def emails(text: str) -> list[Span]:
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (found := _DOMAIN.match(text, at)):
            free = found.end()
            out.append((start, free, "email"))
        at = text.find("@", max(at + 1, free))
    return out


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """Spans of the exact rules, by start and then by kind."""
    out = emails(text)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            out.append((m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            out.append((m.start(), m.end(), "card"))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            out.append((m.start(), m.end(), "phone"))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """Runs that may be secrets: start, end, and their votes and features as bits."""
    for m in _CANDIDATE.finditer(text):
        run, before = m[0], text[max(0, m.start() - _BEFORE) : m.start()]
        digits = sum(c.isdigit() for c in run)
        bits = (
            bool(_MACHINE_MADE.fullmatch(run)),
            bool(_SECRET_WORDS.search(before)),
            bool(_ASSIGNED.search(before)),
            digits > 0,
            4 * digits >= len(run),
            digits < len(run),
            len(run) >= 24,
            len(run) >= 32,
            before.endswith(('"', "'")),
        )
        yield m.start(), m.end(), sum(1 << k for k, b in enumerate(bits) if b)


def agreed_probabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely each pattern of votes marks a secret, by expectation-maximisation.

    Each labeler has a rate of yes among secrets and among others, and labelers
    err independently. Starts from the majority.
    """
    likely = np.clip(votes.mean(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        yes, no = counts * likely, counts * (1 - likely)
        share = (yes.sum() + 1) / (counts.sum() + 2)
        hit = (yes @ votes + 1.8) / (yes.sum() + 2)  # a labeler is taken to be right more often than not
        false = (no @ votes + 0.2) / (no.sum() + 2)
        odds = np.log(share / (1 - share)) + votes @ np.log(hit / false) + (1 - votes) @ np.log((1 - hit) / (1 - false))
        likely = 1 / (1 + np.exp(-odds))
    return likely


def fit_classifier(features: np.ndarray, likely: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """Logistic regression on soft labels: a weight for each feature, and the intercept."""
    x = np.column_stack([features, np.ones(len(features))])
    weights, share = np.zeros(x.shape[1]), counts / max(counts.sum(), 1)
    # Secrets are rare, so both classes get equal weight.
    yes, no = (share * likely).sum(), (share * (1 - likely)).sum()
    share = share * (likely / max(yes, 1e-9) + (1 - likely) / max(no, 1e-9)) / 2
    for _ in range(steps):
        error = likely - 1 / (1 + np.exp(-x @ weights))
        weights += 2 * (x.T @ (share * error) - 1e-3 * weights)
    return weights


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    patterns = Counter(bits for batch in batches for text in batch["text"] if text.is_valid for _, _, bits in candidates(text.as_py()))
    yield pa.RecordBatch.from_arrays([pa.array(list(patterns), pa.int32()), pa.array(list(patterns.values()), pa.int64())], names=["bits", "n"])


def secret_patterns(docs: DataFrame) -> frozenset[int]:
    """The patterns of votes and features that the fitted classifier calls secret."""
    rows = docs.select("text").mapInArrow(_count_patterns, "bits int, n long").groupBy("bits").agg(F.sum("n").alias("n")).orderBy("bits").collect()
    if not rows:
        return frozenset()
    bits, counts = np.array([r.bits for r in rows]), np.array([r.n for r in rows], dtype=float)
    table = (bits[:, None] >> np.arange(_VOTES + _FEATURES)) & 1
    likely = agreed_probabilities(table[:, :_VOTES], counts)
    weights = fit_classifier(table, likely, counts)
    return frozenset(bits[np.column_stack([table, np.ones(len(table))]) @ weights > 0].tolist())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All spans of personal data in each row's text: doc_id, spans (kind, start, end).

    Positions count characters, the end is exclusive, and spans go by start, then
    kind. A candidate that touches a span of the exact rules is no secret. Reads
    doc_id and text; a null or empty text has no spans.
    """
    secret = secret_patterns(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for a, b, k in all_spans(text.as_py() or "", secret)] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], names=["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")


def all_spans(text: str, secret: frozenset[int]) -> list[Span]:
    exact = rule_spans(text)
    added = [(a, b, "secret") for a, b, bits in candidates(text) if bits in secret and not any(s < b and a < e for s, e, _ in exact)]
    return sorted(exact + added, key=lambda s: (s[0], KINDS.index(s[2]))) if added else exact


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as in ``<email>``."""
    secret = secret_patterns(docs)
    at = docs.columns.index("text")

    def mask(text: str | None) -> str | None:
        if not text or not (spans := all_spans(text, secret)):
            return text
        out, free = [], 0
        for start, end, kind in spans:
            if end > free:
                out += [text[free : max(start, free)], f"<{kind}>" if start >= free else ""]
                free = end
        return "".join([*out, text[free:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(at, "text", pa.array([mask(t.as_py()) for t in batch["text"]], pa.string()))

    return docs.mapInArrow(run, docs.schema)

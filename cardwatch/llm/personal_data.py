"""Find e-mail addresses, IP addresses, card and phone numbers in whole texts.

Fixed patterns give the base findings. A skip-chain conditional random field adds
mentions that the patterns miss: a number repeated without its country code, or the
name part of an address on its own, unless it could be an ordinary word. Its nodes are the base findings and all other
tokens that could be personal data. Neighbours in the text share a weak potential;
repeated or similar tokens, however far apart, share a strong one, through a node that
stands for all of them. Loopy belief propagation spreads labels along both, so one entity gets one label throughout a
document. The weights of token shapes are fitted to the base findings of a bounded
sample of documents.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from cardwatch.llm.textarrays import map_texts
from cardwatch.session import ship_package

KINDS = ("email", "ip", "card", "phone")
#: Documents whose findings the shape weights are fitted to.
TRAINING_DOCUMENTS = 5000
#: Log-potentials of equal labels for similar tokens and for neighbours.
SKIP_WEIGHT, CHAIN_WEIGHT = 4.0, 0.2
MESSAGE_ROUNDS = 10
MIN_BELIEF = 0.6
#: Digits or name characters from which a token can be personal data by itself.
MIN_DIGITS, MIN_NAME = 8, 6
#: The longest card and phone numbers.
MAX_DIGITS, MAX_PHONE_DIGITS = 19, 15
#: Numbers without a check digit's agreement for each one that has it.
UNCHECKED = 9

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_BREAK = r"\s,;:!?\"'<>(){}\[\]|#*$%&"
_TOKEN = re.compile(rf"[^{_BREAK}]+")
#: Whole groups of digits joined by single spaces, hyphens, dots or brackets.
_GROUPED = re.compile(rf"(?<![^{_BREAK}])\+?\(?[0-9]++(?:(?:\)[ .-]?\(?|[ .-]\(?|\()[0-9]++)+(?=\.*+(?:[{_BREAK}]|$))")
_GROUP = re.compile(r"[+(]*[0-9]+")
_MANY_DIGITS = re.compile(rf"(?:[0-9][^\s0-9]{{0,2}}){{{MIN_DIGITS}}}")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    out, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            out.append((start, end))
        at = text.find("@", max(end, at + 1))
    return out


def base_findings(text: str) -> list[tuple[int, int, int]]:
    """Start, place of the kind in ``KINDS`` and end, in order."""
    out = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
                out.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                out.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 10 <= len(_DIGIT.findall(m[0])) <= 15:
                out.append((m.start(), 3, m.end()))
    return sorted(out)


def _shape(token: str) -> int:
    """The features of a token as bits: a constant, how many digits, which other signs."""
    digits = len(_DIGIT.findall(token))
    size = 1 + (digits >= 10) + (digits >= 14) + (digits >= 20) if digits >= MIN_DIGITS else 0
    return (1 | 2 << size | ("@" in token) << 7 | token.startswith("+") << 8 | (token.count(".") == 3) << 9
            | ("-" in token) << 10 | any(c.isalpha() for c in token) << 11)


_FEATURES = 12


def _barred(token: str) -> np.ndarray:
    """Log-potentials that rule out the kinds whose form a token cannot have."""
    digits, letters = len(_DIGIT.findall(token)), any(c.isalpha() for c in token)
    allowed = (True, letters, not letters and token.count(".") == 3, not letters and digits <= MAX_DIGITS, not letters and digits <= MAX_PHONE_DIGITS)
    return np.where(allowed, 0.0, -30.0)


def _bits(shape: int) -> np.ndarray:
    return np.array([shape >> k & 1 for k in range(_FEATURES)], float)


def _grouped_numbers(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Numbers outside the base findings that are written in groups apart. A number
    that ends a base finding is cut out of a longer row of groups."""
    known: dict[str, set[str]] = {}
    for a, k, b in base:
        if KINDS[k] in ("card", "phone"):
            digits = "".join(_DIGIT.findall(text[a:b]))
            known.setdefault(digits[-MIN_DIGITS:], set()).add(digits)
    out = []

    def add(groups):
        if len(groups) > 1 and sum(len(digits) for _, _, digits in groups) >= MIN_DIGITS:
            start, end = groups[0][0], groups[-1][1]
            # a bracket around the whole number is no part of it
            out.append((start + (text[start] == "(" and ")" not in text[start:end]), end))

    at = 0
    for start, _, end in [*base, (len(text), 0, len(text))]:
        for m in _GROUPED.finditer(text, at, start) if at < start else ():
            if not any(c in m[0] for c in " ()"):
                continue
            groups = [(g.start(), g.end(), g[0].lstrip("+(")) for g in _GROUP.finditer(text, m.start(), m.end())]
            # from the right, as known numbers are compared from their end
            last = j = len(groups)
            while j:
                number, found = "", None
                for i in range(j - 1, -1, -1):
                    number = groups[i][2] + number
                    if len(number) > MAX_DIGITS:
                        break
                    if any(digits.endswith(number) for digits in known.get(number[-MIN_DIGITS:], ())):
                        found = i
                if found is None:
                    j -= 1
                else:
                    add(groups[j:last])
                    add(groups[found:j])
                    last = j = found
            add(groups[:last])
        at = max(at, end)
    return out


def _loose_tokens(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Tokens outside the base findings that could be personal data."""
    # a name of letters alone, such as "support", may be any word of the text
    names = {n for a, k, b in base if k == 0 and len(n := text[a:b].split("@")[0].lower()) >= MIN_NAME and not n.isalpha()}
    out = _grouped_numbers(text, base) if _DIGIT.search(text) else []
    if names or _MANY_DIGITS.search(text):
        taken = iter([*sorted([*base, *((a, 0, b) for a, b in out)]), (len(text) + 1, 0, len(text) + 1)])
        start, _, end = next(taken)
        for m in _TOKEN.finditer(text):
            while end <= m.start():
                start, _, end = next(taken)
            token = m[0].rstrip(".")
            if start >= m.start() + len(token) and (token.lower() in names or len(_DIGIT.findall(token)) >= MIN_DIGITS):
                out.append((m.start(), m.start() + len(token)))
    return out


def _keys(token: str) -> list[str]:
    """What similar tokens have in common: the last digits, or the name part."""
    digits = "".join(_DIGIT.findall(token))
    return [digits[-MIN_DIGITS:]] if len(digits) >= MIN_DIGITS and "@" not in token else [token.split("@")[0].lower()]


def label(text: str, base: list[tuple[int, int, int]], weights: np.ndarray) -> list[tuple[int, int, int]]:
    """Findings that the field adds to the base ones."""
    loose = _loose_tokens(text, base)
    if not loose:
        return []
    nodes = sorted([(a, b, k) for a, k, b in base] + [(a, b, -1) for a, b in loose])
    states = len(KINDS) + 1
    # after the mentions, one node for each key that they share
    own = np.zeros((2 * len(nodes), states))
    shared: dict[str, int] = {}
    edges = []
    for i, (a, b, kind) in enumerate(nodes):
        token = text[a:b]
        # a base finding is certain
        own[i] = np.where(np.arange(states) == kind + 1, 0.0, -30.0) if kind >= 0 else _bits(_shape(token)) @ weights + _barred(token)
        if i:
            edges.append((i - 1, i, CHAIN_WEIGHT))
        for key in _keys(token):
            # links stay linear in mentions, and any two are two links apart
            node = shared.setdefault(key, len(nodes) + len(shared))
            edges.append((i, node, 2 * SKIP_WEIGHT))
            if kind >= 0:
                # many doubtful mentions do not outvote a certain one
                own[node] += len(nodes) * own[i]
    left, right, strength = (np.array(x) for x in zip(*edges)) if edges else (np.zeros(0, int),) * 3
    source, target = np.concatenate([left, right]), np.concatenate([right, left])
    back = np.concatenate([np.arange(len(left)) + len(left), np.arange(len(left))])
    gain = np.expm1(np.concatenate([strength, strength]))[:, None]
    messages = np.zeros((len(source), states))
    belief = own
    for _ in range(MESSAGE_ROUNDS):
        sent = belief[source] - messages[back]
        sent = np.exp(sent - sent.max(axis=1, keepdims=True))
        # equal labels weigh exp(strength), others 1
        messages = np.log(sent.sum(axis=1, keepdims=True) + gain * sent)
        messages -= messages.max(axis=1, keepdims=True)
        belief = own.copy()
        np.add.at(belief, target, messages)
    share = np.exp(belief - belief.max(axis=1, keepdims=True))
    share /= share.sum(axis=1, keepdims=True)
    best = share.argmax(axis=1)
    return [(a, int(best[i]) - 1, b) for i, (a, b, kind) in enumerate(nodes) if kind < 0 and best[i] and share[i, best[i]] >= MIN_BELIEF]


def fit_shapes(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights of token shapes for each label, by logistic regression on the base
    findings and the loose tokens of ``documents`` documents drawn by their id's hash."""
    ship_package(docs.sparkSession)
    drawn = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)

    def count(batches):
        for batch in batches:
            found = Counter()
            for text in batch.column("text").to_pylist():
                base = base_findings(text or "")
                found.update((_shape(text[a:b]), k + 1) for a, k, b in base)
                # Digits alone say little: for each number of that length that is personal
                # data, there are others, such as order numbers, that are not.
                for a, k, b in base:
                    if k:
                        found[_shape("".join(_DIGIT.findall(text[a:b]))), 0] += UNCHECKED
                # a number that repeats a finding is no example of other text
                known = {key for a, k, b in base if k for key in _keys(text[a:b])}
                found.update((_shape(text[a:b]), 0) for a, b in _loose_tokens(text or "", base) if known.isdisjoint(_keys(text[a:b])))
            yield pa.RecordBatch.from_pylist([{"shape": s, "label": k, "n": n} for (s, k), n in found.items()],
                                             pa.schema({"shape": pa.int64(), "label": pa.int64(), "n": pa.int64()}))

    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id", "left_semi").select("text")
    rows = sample.mapInArrow(count, "shape long, label long, n long").groupBy("shape", "label").agg(F.sum("n").alias("n")).orderBy("shape", "label").collect()
    weights = np.zeros((_FEATURES, len(KINDS) + 1))
    if not rows:
        weights[0, 0] = 1.0
        return weights
    x = np.array([_bits(r["shape"]) for r in rows])
    y = np.eye(len(KINDS) + 1)[[r["label"] for r in rows]]
    n = np.array([r["n"] for r in rows], float)[:, None]
    for _ in range(500):
        p = np.exp(x @ weights - (x @ weights).max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        weights -= x.T @ (n * (p - y)) / n.sum() + 1e-4 * weights
    return weights


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def find(docs: DataFrame) -> DataFrame:
    """Per document the number of base findings of each kind, ``base_sha256`` (a digest
    of their list) and ``spans``, all findings as kind:start:end in code points.

    A null text is empty and has none. ``docs`` needs doc_id and text; repeated
    rows are searched alike.
    """
    weights = fit_shapes(docs)

    def compute(texts):
        rows = []
        for text in texts.to_pylist():
            base = base_findings(text or "")
            counts = [0] * len(KINDS)
            for _, k, _ in base:
                counts[k] += 1
            more = label(text, base, weights) if text else []
            rows.append([*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(sorted(base + more))])
        kinds = [pa.int64()] * len(KINDS) + [pa.string()] * 2
        return [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]

    fields = [StructField(f"n_{k}", LongType()) for k in KINDS] + [StructField("base_sha256", StringType()), StructField("spans", StringType())]
    return map_texts(docs, ["doc_id"], fields, compute)


def document_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search every document for personal data."""
    return find(spark.read.parquet(f"{tables_dir}/documents.parquet"))

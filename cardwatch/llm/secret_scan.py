"""Find secrets in whole texts with column functions only.

Three fixed patterns give the base findings. A battery of randomness tests adds
tokens that no pattern names: the characters of a long token are read as digits
of the encoding they fit (hexadecimal or base64), and tested for uniform use of
the alphabet (chi-squared), for the number of runs above and below its middle, and
for correlation between neighbours. The three p-values are combined. Ordinary
identifiers fail; since many tokens are tested, the level at which a token
counts as not random is set per band of lengths so that few random ones are lost
(Benjamini-Hochberg), and what is left is taken for a secret.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.components import stored

#: Base patterns in the order in which findings of equal start are listed, and
#: the fewest characters of the group that counts.
PATTERNS = {
    "assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
#: Searched in place of the pattern, where only runs of full length can count.
_SEARCHED = {"access": r"AKIA[A-Z0-9]{14,}", "hex": r"(?<![0-9a-f])[0-9a-f]{16,}"}
#: Tokens that are tested: long, and with a digit or a capital inside a word.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
MIXED = r"[0-9]|[a-z][A-Z]"
HEX_DIGITS = "0123456789abcdef"
#: Digits stand between capitals and small letters, so that neighbours and runs tell
#: words, which keep to one case, from random tokens.
BASE64_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789abcdefghijklmnopqrstuvwxyz+/"
#: Share of wrong calls allowed among the tokens found not to be random.
FALSE_DISCOVERIES = 0.05
#: Lower ends of the bands of lengths.
LENGTH_BANDS = (20, 28, 40, 64)
#: Sizes of the classes whose use is tested, in order of the alphabet: halves of the
#: capitals, the digits, halves of the small letters.
_HEX_CLASSES = (3, 3, 3, 3, 4)
_BASE64_CLASSES = (13, 13, 10, 13, 15)
#: Steps in which p-values are counted, per unit of their logarithm.
_STEPS = 50
_SPAN = "array<struct<start:int,end:int,kind:string,text:string>>"
MASK = "[SECRET]"


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Start, end (code points, exclusive) and text of all matches, left to right."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # there is one gap more than matches; it comes last, with a null match
    placed = F.zip_with(gaps, found, lambda g, m: F.struct(F.length(g).alias("gap"), m.alias("m")))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.length(x["m"])
        return F.when(x["m"].isNull(), state).otherwise(F.struct(end.alias("at"), F.concat(state["out"], F.array(F.struct(
            start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), x["m"].alias("text")))).alias("out")))

    none = F.array().cast(_SPAN)
    all_found = F.aggregate(placed, F.struct(F.lit(0).alias("at"), none.alias("out")), step, lambda s: s["out"])
    return F.when(text.rlike(pattern), all_found).otherwise(none)


def base_spans(text: Column) -> dict[str, Column]:
    """The base findings of each kind."""
    out = {}
    lower = F.lower(text)
    named = F.lit(False)
    for word in ("passw", "secret", "token", "api"):
        named = named | F.contains(lower, F.lit(word))
    # a plain search is far cheaper than a pattern with no fixed start
    worth = {"assign": named, "access": F.contains(text, F.lit("AKIA")), "hex": F.lit(True)}
    for kind, (pattern, group, least) in PATTERNS.items():
        spans = F.when(worth[kind], matches(text, _SEARCHED.get(kind, pattern), kind)).otherwise(F.array().cast(_SPAN))
        out[kind] = F.filter(spans, lambda s: F.length(F.regexp_extract(s["text"], pattern, group)) >= least)
    return out


def _above(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z``."""
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _chi_above(x: Column, freedom: int) -> Column:
    c = 2 / (9 * freedom)
    return _above((F.pow(x / freedom, F.lit(1 / 3)) - (1 - c)) / c**0.5)


def randomness(token: Column) -> Column:
    """The combined p-value of the three tests: small if the token is not random."""
    is_hex = token.rlike("^[0-9a-fA-F]+$")
    digits = F.when(is_hex, F.lower(token)).otherwise(F.translate(F.rtrim(token, F.lit("=")), "-_", "+/"))
    alphabet = F.when(is_hex, HEX_DIGITS).otherwise(BASE64_DIGITS)
    size = F.when(is_hex, 16).otherwise(64)
    values = F.transform(F.filter(F.split(digits, ""), lambda c: c != ""), lambda c: (F.instr(alphabet, c) - 0.5) / size)

    def tests(v: Column) -> Column:
        n = F.greatest(F.size(v), F.lit(2)).cast("double")

        def total(f) -> Column:
            return F.aggregate(v, F.lit(0.0), lambda a, x: a + f(x))

        chi, below = F.lit(0.0), F.lit(0.0)
        for hexadecimal, base64 in zip(_HEX_CLASSES, _BASE64_CLASSES):
            share = F.when(is_hex, hexadecimal / 16).otherwise(base64 / 64)
            count = total(lambda x, low=below, high=below + share: F.when((x >= low) & (x < high), 1.0).otherwise(0.0))
            chi, below = chi + (count - n * share) * (count - n * share) / (n * share), below + share
        pairs = F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        changes = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + F.when((p["a"] < 0.5) != (p["b"] < 0.5), 1.0).otherwise(0.0))
        product = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - 0.5) * (p["b"] - 0.5))
        runs = F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        serial = F.abs(product) * 12 / F.sqrt(n - 1)
        logs = -2 * (F.log(_chi_above(chi, len(_HEX_CLASSES) - 1)) + F.log(F.least(2 * _above(runs), F.lit(1.0))) + F.log(F.least(2 * _above(serial), F.lit(1.0))))
        return _chi_above(logs, 6)

    # computed once, then used under a name
    return F.element_at(F.transform(F.array(values), tests), 1)


def _band(length: Column) -> Column:
    return sum((length >= least).cast("int") for least in LENGTH_BANDS)


def tested_tokens(text: Column) -> Column:
    """All tokens that are long enough, with their p-value."""
    mixed = F.filter(matches(text, TOKEN, "random"), lambda s: s["text"].rlike(MIXED))
    return F.transform(mixed, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), randomness(s["text"]).alias("p")))


def levels(tokens: DataFrame) -> dict[int, float]:
    """Per band of lengths the p-value up to which tokens count as not random.

    ``tokens`` has the arrays of :func:`tested_tokens`. They are counted by steps of
    2% in p, so what reaches the driver has a fixed size and very small p stay apart.
    """
    each = tokens.select(F.explode("tokens").alias("t")).select(_band(F.col("t.end") - F.col("t.start")).alias("band"), F.ceil(F.log(F.col("t.p")) * _STEPS).alias("cell"))
    counts: dict[int, dict[int, int]] = {}
    for band, cell, n in each.groupBy("band", "cell").count().collect():
        counts.setdefault(band, {})[cell] = n
    out = {}
    for band, cells in counts.items():
        total, rank, level = sum(cells.values()), 0, 0.0
        for cell in sorted(cells):
            rank += cells[cell]
            if math.exp(cell / _STEPS) <= FALSE_DISCOVERIES * rank / total:
                level = math.exp(cell / _STEPS)
        out[band] = level
    return out


def _random_spans(tokens: Column, base: Column, level: dict[int, float]) -> Column:
    """Tokens that pass for random and touch no base finding."""
    limit = F.create_map(*[F.lit(x) for band in range(1, len(LENGTH_BANDS) + 1) for x in (band, float(level.get(band, 0.0)))])
    kept = F.filter(tokens, lambda t: (t["p"] > limit[_band(t["end"] - t["start"])])
                    & ~F.exists(base, lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    return F.transform(kept, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.lit("random").alias("kind")))


_ORDER = [*PATTERNS, "random"]


def _plain(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))


def _sorted(spans: Column) -> Column:
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, _ORDER)), s["kind"]).alias("rank"),
                                                  s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_sort(keyed)


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(_sorted(spans), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def scan(docs: DataFrame) -> DataFrame:
    """Per document the number of base findings of each kind, ``base`` and
    ``spans`` (arrays of start, end and kind, by start). A null text is empty and
    has none. ``docs`` needs doc_id and text; repeated rows are scanned alike.
    """
    text = F.coalesce("text", F.lit(""))
    found = base_spans(text)
    first = stored(docs.select("doc_id", *[_plain(s).alias(k) for k, s in found.items()], tested_tokens(text).alias("tokens")), "secrets")
    level = levels(first)
    base = F.concat(*PATTERNS)
    return first.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS], base.alias("base"),
                        F.concat(base, _random_spans(F.col("tokens"), base, level)).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by a mask; other columns
    and null texts stay as they are."""
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*[_plain(s) for s in base_spans(text).values()])
    # searched once: the levels need all tokens before the first text can be masked
    found = stored(docs.select("*", base.alias("__base"), tested_tokens(text).alias("__tokens")), "secrets")
    level = levels(found.select(F.col("__tokens").alias("tokens")))
    spans = _sorted(F.concat("__base", _random_spans(F.col("__tokens"), F.col("__base"), level)))

    def step(s: Column, x: Column) -> Column:
        gap = x["start"] - s["at"]
        more = F.when(x["end"] <= s["at"], "").when(gap < 0, "").otherwise(F.concat(F.substring(F.col("text"), s["at"] + 1, gap), F.lit(MASK)))
        return F.struct(F.greatest(s["at"], x["end"]).alias("at"), F.concat(s["out"], more).alias("out"))

    clean = F.aggregate("__spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    masked = F.when(F.size("__spans") > 0, clean).otherwise(F.col("text"))
    return found.withColumn("__spans", spans).withColumn("text", masked).select(*docs.columns)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document; findings are listed as kind:start:end."""
    found = scan(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", *[f"n_{k}" for k in PATTERNS], F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))

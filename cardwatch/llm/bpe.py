"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

Each word is merged with a segment tree: its leaves hold, for every pair of
neighbouring symbols, the pair's merge rank and position, and its root the
smallest of them, which is the leftmost pair of lowest rank. A merge changes at
most three leaves, each in logarithmic time, so a word of a million characters
costs little more per character than a short one. Short words are merged many
at a time, one tree per row of a NumPy array. Words repeat, so each task remembers
a bounded number of encoded words.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField

from cardwatch.llm.textarrays import map_texts, release_memory

#: Encoded words that one task remembers before it starts anew.
REMEMBERED_WORDS = 400_000
_LONGEST_REMEMBERED = 64
#: Words of up to two to this power bytes are merged many at a time.
_ROW_BITS = 5
_NONE = 1 << 62
_POSITION_BITS = 32
_POSITION = (1 << _POSITION_BITS) - 1
#: Below this code point no character combines with another, and the
#: lower-casing and classes of Python and of the vocabulary's rules agree.
_PLAIN = "ɐ"


def merge_word(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge neighbouring symbols until no pair has a rank; ``merges`` maps a
    pair to its rank and the symbol it becomes."""
    n = len(symbols)
    if n < 2:
        return symbols
    size = 1 << (n - 2).bit_length() if n > 2 else 1
    tree = [_NONE] * (2 * size)
    get = merges.get
    for i in range(n - 1):
        found = get((symbols[i], symbols[i + 1]))
        if found:
            tree[size + i] = found[0] << _POSITION_BITS | i
    for k in range(size - 1, 0, -1):
        a, b = tree[2 * k], tree[2 * k + 1]
        tree[k] = a if a < b else b
    if tree[1] == _NONE:
        return symbols
    symbols = symbols.copy()
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def put(leaf: int, value: int) -> None:
        k = size + leaf
        if tree[k] == value:
            return
        tree[k] = value
        while k > 1:
            other = tree[k ^ 1]
            k >>= 1
            least = value if value < other else other
            if tree[k] == least:
                return
            tree[k] = value = least

    while (top := tree[1]) != _NONE:
        i = top & _POSITION
        j = after[i]
        symbols[i] = get((symbols[i], symbols[j]))[1]
        symbols[j] = -1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            put(j, _NONE)
            found = get((symbols[i], symbols[k]))
            put(i, found[0] << _POSITION_BITS | i if found else _NONE)
        else:
            if j < n - 1:
                put(j, _NONE)
            put(i, _NONE)
        h = before[i]
        if h >= 0:
            found = get((symbols[h], symbols[i]))
            put(h, found[0] << _POSITION_BITS | h if found else _NONE)
    return [s for s in symbols if s >= 0]


class PairTable:
    """Merge ranks and results for arrays of symbol pairs."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]):
        keys = np.array([a << 32 | b for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ranks = np.array([r for r, _ in merges.values()], np.int64)[order]
        self.results = np.array([s for _, s in merges.values()], np.int64)[order]

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each pair stands in the table, and whether it is there."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, (self.keys[at] == keys) & (left >= 0) & (right >= 0)


def merge_rows(symbols: np.ndarray, table: PairTable) -> np.ndarray:
    """As :func:`merge_word` for each row of ``symbols``, whose width is a power
    of two and whose unused places, at the end and in the result, are -1."""
    rows, width = symbols.shape
    low = width - 1
    bits = width.bit_length()

    def leaf(left, right, position):
        at, there = table.find(left, right)
        return np.where(there, table.ranks[at] << bits | position, _NONE)

    # place `width` takes writes for neighbours that do not exist
    symbols = np.concatenate([symbols, np.full((rows, 1), -1)], axis=1)
    tree = np.full((rows, 2 * width), _NONE)
    tree[:, width:-1] = leaf(symbols[:, : low], symbols[:, 1 : width], np.arange(low))
    for k in range(width - 1, 0, -1):
        np.minimum(tree[:, 2 * k], tree[:, 2 * k + 1], out=tree[:, k])
    after = np.tile(np.minimum(np.arange(1, width + 2), width), (rows, 1))
    before = np.tile(np.concatenate([[width], np.arange(width)]), (rows, 1))
    live = np.flatnonzero(tree[:, 1] != _NONE)
    while len(live):
        i = tree[live, 1] & ((1 << bits) - 1)
        j = after[live, i]
        at, _ = table.find(symbols[live, i], symbols[live, j])
        merged = table.results[at]
        symbols[live, i] = merged
        symbols[live, j] = -1
        k, h = after[live, j], before[live, i]
        after[live, i] = k
        before[live, k] = i
        for place, value in ((j, _NONE), (i, leaf(merged, symbols[live, k], i)), (h, leaf(symbols[live, h], merged, h))):
            # a missing left neighbour writes to the last leaf, which never holds a pair
            node = np.minimum(place, low) + width
            tree[live, node] = np.where(place == width, _NONE, value)
            while width > 1 and node[0] > 1:
                node >>= 1
                tree[live, node] = np.minimum(tree[live, 2 * node], tree[live, 2 * node + 1])
        live = live[tree[live, 1] != _NONE]
    return symbols[:, :width]


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary:
    printable Latin-1 bytes stand for themselves, the rest follow from U+0100."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


def _token_strings(spec: dict) -> list[str]:
    """The string of each id of a vocabulary file."""
    strings = [*spec["model"]["vocab"].items(), *((t["content"], t["id"]) for t in spec["added_tokens"])]
    tokens = [""] * (1 + max(i for _, i in strings))
    for token, i in strings:
        tokens[i] = token
    return tokens


@lru_cache(maxsize=2)
def token_strings(path: str) -> list[str]:
    """What decoding needs of a vocabulary: a small part of what encoding does."""
    with open(path, encoding="utf-8") as f:
        return _token_strings(json.load(f))


def decode_ids(ids: bytes, tokens: list[str]) -> str:
    """The tokens' strings with spaces between, as this vocabulary names no decoder."""
    return " ".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


class WordTokenizer:
    """The vocabulary's rules: normalise, cut into words, merge each word.

    Texts in plain Latin letters take short cuts that give the same words;
    others are normalised and cut by the tokenizers library. Merging is always
    done here.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in reversed(list(enumerate(pairs)))}
        letters = _byte_letters()
        self.table = PairTable(self.merges)
        self.inner = np.array([vocab[letters[b]] for b in range(256)], np.int64)
        self.last = np.array([vocab[letters[b] + self.suffix] for b in range(256)], np.int64)
        self.byte_of = {c: b for b, c in letters.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.is_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.pieces = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n\n")
        self.odd = regex.compile(rf"[^\x09-\x0d\x20-\x84\x86-{chr(ord(_PLAIN) - 1)}]")
        self.library = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def _merge(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each piece, short ones merged together by size."""
        out, groups = {}, {}
        for p in pieces:
            groups.setdefault((len(p) - 1).bit_length(), []).append(p)
        for bits, group in groups.items():
            if bits > _ROW_BITS or len(group) < 32:
                for p in group:
                    symbols = merge_word([*self.inner[np.frombuffer(p[:-1], np.uint8)].tolist(), int(self.last[p[-1]])], self.merges)
                    out[p] = np.array(symbols, "<u4").tobytes()
                continue
            width = 1 << bits
            raw = np.frombuffer(b"".join([p.ljust(width, b"\0") for p in group]), np.uint8).reshape(-1, width)
            end = np.array([len(p) for p in group]) - 1
            symbols = np.where(np.arange(width) < end[:, None], self.inner[raw], -1)
            rows = np.arange(len(group))
            symbols[rows, end] = self.last[raw[rows, end]]
            symbols = merge_rows(symbols, self.table)
            kept = symbols >= 0
            ids, stops = symbols[kept].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
            out.update(zip(group, [ids[a:b] for a, b in zip([0, *stops], stops)]))
        return out

    def _cut(self, text: str) -> list[bytes | int]:
        """The pieces of any text in order; special tokens as their ids."""
        out: list[bytes | int] = []
        for part in self.is_special.split(text):
            if part in self.special:
                out.append(self.special[part])
            elif part:
                found = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))
                out += [bytes(self.byte_of[c] for c in p) for p, _ in found if p]
        return out

    def _add(self, words: list[str], odd: set[str]) -> None:
        """Encode new words, some of them ``odd`` whole texts, and remember them."""
        cut = {w: self._cut(w) for w in words if "<|" in w or w in odd}
        plain = [w for w in words if w not in cut] if cut else words
        # one search over all plain words, which hold no white space
        found = "\n".join(self.pieces.findall("\n\n".join(plain).lower())).encode().split(b"\n\n\n\n") if plain else []
        own = [p.split(b"\n") for p in found]
        ids = self._merge(list({p for ps in own for p in ps}.union(*([p for p in ps if isinstance(p, bytes)] for ps in cut.values()))))
        self.known.update((w, ids[ps[0]] if len(ps) == 1 else b"".join([ids[p] for p in ps])) for w, ps in zip(plain, own))
        for w, ps in cut.items():
            self.known[w] = b"".join([ids[p] if isinstance(p, bytes) else p.to_bytes(4, "little") for p in ps])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        # plain texts are taken word by word, others whole
        odd = set(filter(self.odd.search, texts))
        parts = [[t] if t in odd else t.split() for t in texts]
        new = list(set().union(*parts).difference(self.known))
        if new:
            self._add(new, odd)
        find = self.known.__getitem__
        out = [b"".join(map(find, ws)) for ws in parts]
        for w in new:
            if len(w) > _LONGEST_REMEMBERED:
                del self.known[w]
        return out


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def encode(docs: DataFrame, vocabulary: str, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Columns ``keep`` (all by default) with ``token_ids`` (binary, little-endian
    unsigned 32-bit ids) and ``n_tokens``. A null text counts as empty and has no
    tokens. Columns of ``docs`` with those two names are replaced."""
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("token_ids", "n_tokens")]

    def compute(texts):
        own = tokenizer(vocabulary)
        ids = own.encode([t or "" for t in texts.to_pylist()])
        return [pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())]

    return map_texts(docs, keep, [StructField("token_ids", BinaryType()), StructField("n_tokens", LongType())], compute, text,
                     forget=tokenizer.cache_clear)


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """All columns and ``decoded``, the text that ``token_ids`` stand for (null
    ids: an empty text). A column named ``decoded`` is replaced."""
    keep = [c for c in tokens.columns if c != "decoded"]
    schema = tokens.select(*keep).schema.add("decoded", StringType())

    def run(batches):
        strings = token_strings(vocabulary)
        for batch in batches:
            for k in range(0, len(batch), 64):
                part = batch.slice(k, 64)
                made = pa.array([decode_ids(x or b"", strings) for x in part.column("token_ids").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, made], names=schema.names)
        token_strings.cache_clear()
        del strings
        release_memory()

    return tokens.select(*keep).mapInArrow(run, schema)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document its number of tokens and digests of the ids and of the
    decoded text, to compare two encodings of a corpus without shipping them."""
    both = decode(encode(docs, vocabulary, ["doc_id"]), vocabulary)
    return both.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode it again and return the digests."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)

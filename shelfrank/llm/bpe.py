"""Byte-level BPE encoding and decoding through a trie of words.

The last token of a prefix's encoding depends only on shorter prefixes: it is the
one token that ends the prefix and stays apart from the last token of what
precedes it.  So the distinct words of a slice of texts form a trie, a depth-first
walk gives every node its last token, and a word's encoding is read off by
stepping back from its end.  Prefixes that words share are worked out once.

Texts never leave their row: each task encodes its own batches, with a bounded
memory of words it has met.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shelfrank.llm.batches import add_columns

# How byte-level BPE cuts a text into pieces before merging.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

# The same for texts whose letters all lie below U+0250, where the classes are short.
_LETTER, _NUMBER, _BLANK = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
LATIN_PIECES = (f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_BLANK}{_LETTER}{_NUMBER}]+"
                f"|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")

#: Words, and pairs of tokens, that a task remembers before it starts afresh.
KNOWN_WORDS = 400_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_bytes(spec: str) -> dict[int, bytes]:
    """The bytes that each token id of a tokenizer file stands for; all that decoding needs."""
    data, letters = json.loads(spec), _byte_letters()
    added = {t["id"]: t["content"].encode() for t in data.get("added_tokens", [])}
    return {i: bytes(letters[c] for c in t) for t, i in data["model"]["vocab"].items() if i not in added} | added


def decode_tokens(packed: bytes | None, bytes_of: dict[int, bytes]) -> str:
    """Text of packed token ids; bytes that are not UTF-8 become U+FFFD."""
    ids = memoryview(packed or b"").cast("I")
    return b"".join(map(bytes_of.__getitem__, ids)).decode("utf-8", "replace")


class Bpe:
    """Vocabulary and merges of one tokenizer file (the JSON text of a byte-level BPE)."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        self.added = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        by_text = {t: i for t, i in model["vocab"].items() if t not in self.added}
        self.bytes_of = token_bytes(spec)
        self.id_of = {self.bytes_of[i]: i for i in by_text.values()}
        self.longest = max(map(len, self.id_of))
        self.rank: dict[tuple[int, int], int] = {}
        # For each merged token: when it was formed, and from which two.
        self.formed: dict[int, tuple[int, int, int]] = {}
        for n, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (by_text[a], by_text[b]), by_text[a + b]
            if whole in self.formed:
                raise ValueError(f"two merges form the token {a + b!r}; such a vocabulary is not supported")
            self.rank[pair] = n
            self.formed[whole] = (n, *pair)
        self.pieces = regex.compile(PIECES)
        self.latin_pieces = re.compile(LATIN_PIECES)
        self.pairs: dict[tuple[int, int], bool] = {}
        found = sorted(map(regex.escape, self.added), key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(found) + ")") if found else None
        self.known: dict[str, bytes] = {}

    def apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are what encoding their joined bytes gives.

        Merges are undone from the latest to the earliest.  The tokens that touch
        at each moment must not be a pair that would have merged before the moment
        ended; of equal merges the one further left comes first.
        """
        until = float("inf")
        while True:
            if self.rank.get((left, right), until) < until:
                return False
            a, b = self.formed.get(left), self.formed.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and a[0] > b[0]):
                until, left = a[0], a[2]
            else:
                until, right = b[0] + 0.5, b[1]

    def learn(self, words: Iterable[str]) -> None:
        """Encode distinct words.  In sorted order the words are the leaves of
        their trie from left to right, so the tokens along the path to the last
        word serve the next one as far as both agree."""
        last, before = [-1], b""  # last[d]: last token of the current word's first d bytes
        id_of, longest, bytes_of, pairs = self.id_of, self.longest, self.bytes_of, self.pairs
        for word, text in sorted((w.encode(), w) for w in words):
            depth, n = 0, min(len(word), len(before))
            while depth < n and word[depth] == before[depth]:
                depth += 1
            del last[depth + 1:]
            for end in range(depth + 1, len(word) + 1):
                for size in range(min(end, longest), 0, -1):
                    token = id_of.get(word[end - size:end])
                    if token is None:
                        continue
                    if size < end:
                        pair = last[end - size], token
                        valid = pairs.get(pair)
                        if valid is None:
                            valid = pairs[pair] = self.apart(*pair)
                        if not valid:
                            continue
                    last.append(token)
                    break
                else:
                    raise ValueError(f"the vocabulary has no token for a byte of {text!r}")
            ids, at = [], len(word)
            while at:
                ids.append(last[at])
                at -= len(bytes_of[last[at]])
            self.known[text] = b"".join(i.to_bytes(4, "little") for i in reversed(ids))
            before = word

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text, packed as little-endian unsigned 32-bit integers."""
        cut: list[list[str]] = []
        for text in texts:
            text = text or ""
            parts = self.cut.split(text) if self.cut and any(t in text for t in self.added) else [text]
            found: list[str] = []
            for n, part in enumerate(parts):  # every second part is an added token
                pieces = self.latin_pieces if part.isascii() or max(part) < "\u0250" else self.pieces
                found += [part] if n % 2 else pieces.findall(part)
            cut.append(found)
        for memory in (self.known, self.pairs):
            if len(memory) > KNOWN_WORDS:
                memory.clear()
        self.known |= {t: i.to_bytes(4, "little") for t, i in self.added.items()}
        self.learn({p for found in cut for p in found}.difference(self.known))
        return [b"".join(map(self.known.__getitem__, found)) for found in cut]


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """JSON text of a tokenizer file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def _loaded(spec: str) -> Bpe:
    """One tokenizer per Python worker, with the words it has learnt so far."""
    return Bpe(spec)


def encode(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with ``tokens``: each whole text's token ids, packed as
    little-endian unsigned 32-bit integers.

    ``tokenizer`` is the JSON text of a byte-level BPE file.  A NULL or empty
    text has no tokens.  An input column called ``tokens`` is replaced; all
    others, and repeated rows, are kept.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def start():
        bpe = _loaded(spec.value)
        return lambda texts: [pa.array(bpe.encode(texts.to_pylist()), pa.binary())]

    return add_columns(docs, text, {"tokens": "binary"}, start)


def decode(docs: DataFrame, tokenizer: str, tokens: str = "tokens") -> DataFrame:
    """``docs`` with ``decoded``: the text of its packed token ids; NULL has the empty text."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def start():
        bytes_of = token_bytes(spec.value)
        return lambda packed: [pa.array([decode_tokens(p, bytes_of) for p in packed.to_pylist()], pa.string())]

    return add_columns(docs, tokens, {"decoded": "string"}, start)

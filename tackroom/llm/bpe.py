"""Byte-pair encoding by speculation, with the exact merge as the exception.

Encoding a word merges its characters pair by pair in the order of the merge rules. A
guess is much cheaper: take the longest token that fits, again and again. The guess is
right if and only if each token is reachable and no merge rule would have acted across
the border of two neighbours. Each pair of neighbours is checked on its own, all pairs of
a batch of words at once; only words with a failing pair are merged rule by rule.

The tokenizer file is read as published: its normalisation, its split pattern, its
vocabulary with word-end tokens, and its special tokens, which are recognised in texts.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END = "\n"  # stands for the word-end suffix; the byte alphabet has no line feed
NEVER = np.int64(1 << 40)
CACHED_CHUNKS = 500_000
BATCH_ROWS = 1000


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself where it is printable, else
    the next free one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class WordBpe:
    """Encodes with a byte-level BPE vocabulary that marks word ends."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.names = [""] * (1 + max([*model["vocab"].values(), *(t["id"] for t in spec["added_tokens"])]))
        for name, k in [*model["vocab"].items(), *((t["content"], t["id"]) for t in spec["added_tokens"])]:
            self.names[k] = name
        suffix = model["end_of_word_suffix"]
        marked = lambda name: name[: -len(suffix)] + END if name.endswith(suffix) and name != suffix else name
        self.ids = {marked(name): k for name, k in model["vocab"].items()}
        self.longest: dict[str, int] = {}  # token by its first three characters
        for name in self.ids:
            self.longest[name[:3]] = max(len(name), self.longest.get(name[:3], 0))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        tokenizer = Tokenizer.from_str(definition)
        self.normalizer, self.model = tokenizer.normalizer, tokenizer.model
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.alphabet = dict(enumerate(byte_alphabet()))
        self._read_merges([tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]], marked)
        self.chunks: dict[str, bytes] = {}

    def _read_merges(self, merges: list[tuple[str, str]], marked) -> None:
        size = len(self.names)
        keys = np.empty(len(merges), np.int64)
        # How each token comes about: by which rule, from which two parts. Characters were always there.
        self.made = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        for rank, pair in enumerate(merges):
            a, b = (self.ids[marked(x)] for x in pair)
            whole = self.ids[marked("".join(pair))]
            keys[rank] = a * size + b
            self.made[whole], self.left[whole], self.right[whole] = rank, a, b
        order = np.argsort(keys)
        self.pair_keys = np.r_[keys[order], np.iinfo(np.int64).max]
        self.pair_ranks = np.r_[order, NEVER]
        # A token is reachable if its own two parts stay apart until the rule that joins them.
        composed = self.made >= 0
        self.reachable = np.ones(size, bool)
        self.reachable[composed] = self.stay_apart(self.left[composed], self.right[composed], self.made[composed])
        for k in np.argsort(self.made):
            if self.made[k] >= 0:
                self.reachable[k] &= self.reachable[self.left[k]] and self.reachable[self.right[k]]

    def stay_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """For each pair of neighbours: whether no rule before `until` acts across their border.

        Goes back in time from the finished tokens: the one made last is taken apart first. At
        every moment the two parts at the border must have no rule that would have come before
        the rules that used them up.
        """
        size = len(self.names)
        fine = np.ones(len(a), bool)
        used_a = np.full(len(a), NEVER) if until is None else until.copy()
        used_b = used_a.copy() if until is None else until - 1
        open_, a, b = np.arange(len(a)), a.astype(np.int64), b.astype(np.int64)
        while len(open_):
            key = a * size + b
            place = np.searchsorted(self.pair_keys, key)
            rule = np.where(self.pair_keys[place] == key, self.pair_ranks[place], NEVER)
            # With equal rules the leftmost place goes first: a's own merge, but not b's.
            crossed = (rule < used_a) & (rule <= used_b) & (rule < NEVER)
            fine[open_[crossed]] = False
            made_a, made_b = self.made[a], self.made[b]
            go_on = ~crossed & ((made_a >= 0) | (made_b >= 0))
            open_, a, b, used_a, used_b, made_a, made_b = (x[go_on] for x in (open_, a, b, used_a, used_b, made_a, made_b))
            first = made_a > made_b
            used_a, used_b = np.where(first, made_a, used_a), np.where(first, used_b, made_b)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return fine

    def propose(self, word: str) -> list[int]:
        """The longest token that fits, again and again; the last character keeps its word end."""
        ids, longest = self.ids, self.longest
        found, at, size = [], 0, len(word)
        while at < size:
            end = at + longest.get(word[at : at + 3], 2)
            if end >= size - 1:
                end = size
            token = ids.get(word[at:end])
            while token is None:
                end -= 1 if end < size else 2
                token = ids.get(word[at:end])
            found.append(token)
            at = end
        return found

    def merge(self, word: str) -> bytes:
        """The tokens by the rules: always the earliest rule that applies, leftmost first."""
        return np.array([t.id for t in self.model.tokenize(word[:-1])], "<u4").tobytes()

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Tokens of words in the byte alphabet, each ending in `END`."""
        guesses = list(map(self.propose, words))
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        flat = np.fromiter(chain.from_iterable(guesses), np.int64, sizes.sum())
        of = np.repeat(np.arange(len(words)), sizes)
        inside = of[1:] == of[:-1]
        pairs, which = np.unique(flat[:-1][inside] * len(self.names) + flat[1:][inside], return_inverse=True)
        apart = self.stay_apart(pairs // len(self.names), pairs % len(self.names))[which]
        failed = np.union1d(of[1:][inside][~apart], of[~self.reachable[flat]])
        packed, ends = flat.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
        tokens = [packed[a:b] for a, b in zip([0, *ends], ends)]
        for k in failed.tolist():
            tokens[k] = self.merge(words[k])
        return tokens

    def _split(self, chunk: str) -> list[str | bytes]:
        """The words of a chunk of text in the byte alphabet, special tokens as their ids."""
        if "<" in chunk and self.at_special:
            parts = self.at_special.split(chunk)
            if len(parts) > 1:
                ids = {name: k.to_bytes(4, "little") for name, k in self.special.items()}
                return [x for p in parts for x in ([ids[p]] if p in ids else self._split(p))]
        if chunk.isascii() and chunk.isprintable():  # then the byte alphabet changes nothing
            return [w + END for w in self.words.findall(chunk.lower())]
        text = self.normalizer.normalize_str(chunk)
        return [w.encode().decode("latin-1").translate(self.alphabet) + END for w in self.words.findall(text)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers.

        No word reaches over a space or line feed, so texts are cut there and each different
        chunk is encoded once for as long as it stays in the cache.
        """
        cut = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.chunks) > CACHED_CHUNKS:
            self.chunks.clear()
        new = list(set(chain.from_iterable(cut)).difference(self.chunks))
        split = list(map(self._split, new))
        words = list({w for w in chain.from_iterable(split) if isinstance(w, str)})
        tokens = dict(zip(words, self.encode_words(words))) if words else {}
        for chunk, parts in zip(new, split):
            self.chunks[chunk] = tokens[parts[0]] if len(parts) == 1 and parts[0] in tokens else b"".join([tokens.get(p, p) for p in parts])
        return [b"".join(map(self.chunks.__getitem__, chunks)) for chunks in cut]

    def decode(self, ids: bytes) -> str:
        """The tokens' names, separated by spaces, as the tokenizer file has no decoder of its own."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _loaded(file_name: str) -> WordBpe:
    """The tokenizer, read once per Python process from the copy that Spark sent along."""
    with open(SparkFiles.get(file_name), encoding="utf-8") as file:
        return WordBpe(file.read())


def _share(docs: DataFrame, tokenizer: str) -> str:
    """Sends the tokenizer file to all executors; returns the name to load it by."""
    docs.sparkSession.sparkContext.addFile(tokenizer)
    return tokenizer.rstrip("/").rpartition("/")[2]


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids): the token ids of each whole text as little-endian unsigned 32-bit integers.

    `tokenizer` is the path of a tokenizer file on the machine that runs the session. A null
    text is empty and has no tokens.
    """
    name = _share(docs, tokenizer)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(name)
        for batch in batches:
            for k in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(k, BATCH_ROWS)
                ids = bpe.encode([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(rows, "doc_id long, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """`encoded` (doc_id, ids) with the decoded text added as `text`; null ids give an empty text."""
    name = _share(encoded, tokenizer)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(name)
        for batch in batches:
            for k in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(k, BATCH_ROWS)
                texts = [bpe.decode(i or b"") for i in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(rows, "doc_id long, ids binary, text string")

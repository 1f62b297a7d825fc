"""Byte-level BPE encoding and decoding with a segment tree over adjacent pair ranks.

A text is cut into pre-tokens; each distinct pre-token of a batch is merged once.
For every pre-token a segment tree holds the merge rank of each pair of adjacent
symbols, so its root is the lowest rank and, among equals, the leftmost pair. A
merge changes three leaves and their ancestors. Pre-tokens of similar length are
merged side by side, one tree per row of a numpy array.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.llm.staging import new_name, read_table, small_batches

# Pre-token pattern of this family of byte-level vocabularies.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"

NONE = np.iinfo(np.int64).max
TREE_CELLS = 1 << 16  # pre-tokens merged side by side fit in a core's cache
KNOWN_PIECES = 300_000
CHARS_AT_ONCE = 2_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A vocabulary read from the text of a tokenizer's JSON file."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        model, letters = data["model"], byte_letters()
        vocab: dict[str, int] = model["vocab"]
        if data["normalizer"] or data["pre_tokenizer"]["type"] != "ByteLevel" or data["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("only plain byte-level vocabularies are supported")
        special = [t for t in data["added_tokens"] if t["special"]]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in data["added_tokens"]) or len(special) < len(data["added_tokens"]):
            raise ValueError("added tokens must be plain special tokens")
        self.special = {t["content"]: t["id"] for t in special}
        self.tokens = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            self.tokens[i] = bytes(letters[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges])
        self.pair_ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.pair_ranks]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids; NONE where the pair does not merge or an id is negative."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair), self.pair_ranks[at], NONE)

    def encode_pieces(self, pieces: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each pre-token with its ids as little-endian 32-bit integers."""
        pieces = list(pieces)
        words = [piece.encode() for piece in pieces]
        bits = np.array([max(1, (len(word) - 1).bit_length()) for word in words], np.int64)
        for size in np.unique(bits).tolist():
            group = np.flatnonzero(bits == size).tolist()
            step = max(1, TREE_CELLS >> size)
            for at in range(0, len(group), step):
                part = group[at : at + step]
                symbols = self._merge([words[i] for i in part], size)
                kept = symbols >= 0
                ids = symbols[kept].astype("<u4").tobytes()
                ends = (np.cumsum(kept.sum(axis=1)) * 4).tolist()
                yield from zip([pieces[i] for i in part], [ids[a:b] for a, b in zip([0, *ends], ends)])

    def _merge(self, words: list[bytes], bits: int) -> np.ndarray:
        """Merge all ``words`` (at most 2**bits bytes each) to the end; one row of ids per word, gaps are -1."""
        size, n = 1 << bits, len(words)
        width = size + 1  # the last column stands for "no neighbour"
        lengths = np.fromiter(map(len, words), np.int64, n)
        symbols = np.full((n, width), -1, np.int64)
        symbols[:, :size][np.arange(size) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        tree = np.full((n, 2 * size), NONE)
        ranks = self.ranks(symbols[:, :-1], symbols[:, 1:])
        tree[:, size:] = np.where(ranks == NONE, NONE, ranks << bits | np.arange(size))
        for level in range(bits - 1, -1, -1):
            low, high = 1 << level, 2 << level
            np.minimum(tree[:, 2 * low : 2 * high : 2], tree[:, 2 * low + 1 : 2 * high : 2], out=tree[:, low:high])
        after = np.tile(np.minimum(np.arange(1, width + 1), size), n)
        before = np.tile(np.r_[size, np.arange(size)], n)
        flat, tree = symbols.reshape(-1), tree.reshape(-1)

        words_left = np.flatnonzero(tree[1 :: 2 * size] != NONE)
        while len(words_left):
            row, top = words_left * width, words_left * (2 * size)
            best = tree[top + 1]
            at = best & (size - 1)
            gone, left = after[row + at], before[row + at]
            right = after[row + gone]
            new = self.merged[best >> bits]
            flat[row + at], flat[row + gone] = new, -1
            after[row + at], before[row + right] = right, at
            place = np.concatenate([at, left])
            ranks = self.ranks(np.concatenate([new, flat[row + left]]), np.concatenate([flat[row + right], new]))
            ranks = np.where(ranks == NONE, NONE, ranks << bits | place)
            real = left < size  # without a left neighbour, the merged pair's own leaf is written again
            n_left = len(at)
            ranks[n_left:] = np.where(real, ranks[n_left:], ranks[:n_left])
            leaves = np.concatenate([gone, at, np.where(real, left, at)]) + size
            tops = np.tile(top, 3)
            tree[tops[:n_left] + leaves[:n_left]] = NONE
            tree[tops[n_left:] + leaves[n_left:]] = ranks
            for _ in range(bits):
                leaves >>= 1
                child = tops + 2 * leaves
                tree[tops + leaves] = np.minimum(tree[child], tree[child + 1])
            words_left = words_left[tree[top + 1] != NONE]
        return symbols[:, :-1]

    def cutter(self) -> Callable[[str], list[str]]:
        """A function that cuts a text into pre-tokens and special tokens."""
        pieces = regex.compile(PRE_TOKENS).findall
        if not self.special:
            return pieces
        names = sorted(self.special, key=len, reverse=True)
        split = regex.compile("(" + "|".join(map(regex.escape, names)) + ")").split

        def cut(text: str) -> list[str]:
            if not any(name in text for name in names):
                return pieces(text)
            return [p for i, part in enumerate(split(text)) for p in ([part] if i % 2 else pieces(part))]

        return cut


def over_pieces(bpe: ByteBpe, texts: Iterable[str | None], known: dict, value: Callable[[bytes], object]) -> Iterator[list]:
    """For each text the ``value`` of the ids of each of its pre-tokens, in order; null texts count as empty.

    ``known`` keeps these values between calls, so that a pre-token is merged once;
    past a fixed number of entries the older half is forgotten.
    """
    cut, texts, at = bpe.cutter(), [t or "" for t in texts], 0
    while at < len(texts):
        chars, part = 0, []
        while at < len(texts) and (not part or chars + len(texts[at]) <= CHARS_AT_ONCE):
            chars += len(texts[at])
            part.append(cut(texts[at]))
            at += 1
        if len(known) > KNOWN_PIECES:
            for old in list(known)[: len(known) // 2]:
                del known[old]
        new = set().union(*part).difference(known)
        for name in new & bpe.special.keys():
            known[name] = value(np.array([bpe.special[name]], "<u4").tobytes())
        for piece, ids in bpe.encode_pieces(new - bpe.special.keys()):
            known[piece] = value(ids)
        for pieces in part:
            yield list(map(known.__getitem__, pieces))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load(path: str) -> ByteBpe:
    """Read a vocabulary file on the driver; it is then sent to the tasks, its size being that of the file."""
    with open(path, encoding="utf-8") as file:
        return ByteBpe(file.read())


def encoded_batches(bpe: ByteBpe, batches: Iterator[pd.DataFrame], text: str, ids: str) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, a few at a time, with ``ids`` in place of ``text``."""
    known: dict[str, bytes] = {}
    for batch in small_batches(batches):
        encoded = [b"".join(ids_of_pieces) for ids_of_pieces in over_pieces(bpe, batch[text], known, bytes)]
        yield batch[[c for c in batch if c not in (text, ids)]].assign(**{ids: pd.Series(encoded, batch.index, object)})


def decoded_batches(bpe: ByteBpe, batches: Iterator[pd.DataFrame], ids: str, text: str) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, a few at a time, with the ``text`` of their ``ids`` added."""
    token = bpe.tokens.__getitem__
    for batch in small_batches(batches):
        decoded = [b"".join(map(token, np.frombuffer(i or b"", "<u4").tolist())).decode("utf-8", "replace") for i in batch[ids]]
        yield batch.assign(**{text: pd.Series(decoded, batch.index, object)})


def encode(docs: DataFrame, bpe: ByteBpe, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with ``text`` replaced by ``ids``: the token ids as little-endian unsigned 32-bit integers (binary).

    Special tokens written out in a text become that token. Null and empty texts have no ids.
    A column already named like ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe)
    schema = docs.select(*(c for c in docs.columns if c not in (text, ids)), F.lit(b"").alias(ids)).schema
    return docs.mapInPandas(lambda batches: encoded_batches(shared.value, batches, text, ids), schema)


def decode(encoded: DataFrame, bpe: ByteBpe, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with the text of its ``ids`` added; bytes that are not UTF-8 become U+FFFD, null ids an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(bpe)
    schema = encoded.select("*", F.lit("").alias(text)).schema
    return encoded.mapInPandas(lambda batches: decoded_batches(shared.value, batches, ids, text), schema)


def encode_and_decode(docs: DataFrame, bpe: ByteBpe, text: str = "text", ids: str = "ids") -> DataFrame:
    """What :func:`decode` makes of :func:`encode`, with one Python process a task in place of two."""
    shared = docs.sparkSession.sparkContext.broadcast(bpe)
    others = [c for c in docs.columns if c not in (text, ids)]
    schema = docs.select(*others, F.lit(b"").alias(ids), F.lit("").alias(text)).schema

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return decoded_batches(shared.value, encoded_batches(shared.value, batches, text, ids), ids, text)

    return docs.mapInPandas(each, schema)


def token_round_trip(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them."""
    bpe = load(vocabulary or default_vocabulary())
    return encode_and_decode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), bpe).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def tokenised(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The training form of ``docs``: the ids in place of the text, their number, and whether they decode to the text exactly.

    These columns, ids, n_tokens and exact, replace those of ``docs`` so named.
    """
    bpe, digest = load(vocabulary or default_vocabulary()), new_name(docs.columns, "text_digest")
    docs_with_digest = docs.withColumn(digest, F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    return encode_and_decode(docs_with_digest, bpe).select(
        *(c for c in docs.columns if c not in ("text", "ids", "n_tokens", "exact")),
        "ids",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        (F.sha2(F.col("text").cast("binary"), 256) == F.col(digest)).alias("exact"),
    )

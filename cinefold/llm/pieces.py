"""SentencePiece encoding that keeps, for every token, the bytes of the text it came from.

A text is normalised by a compiled character map, a double-array trie that gives the
longest matching prefix at each place. Every normalised byte remembers where it came
from, so after merging, each piece is projected to its span of the original text.
Pieces never reach over the start of a word, so each distinct word is merged once.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.llm.staging import read_table, small_batches

SPACE = "▁"  # stands for a space in pieces
# Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
KNOWN_WORDS = 500_000
WIDTHS = (6, 10, 16, 40)  # words of up to so many characters are merged side by side
ROWS_AT_ONCE = 20_000
CHARS_AT_ONCE = 2_000_000
NONE = 1 << 31  # stands for no symbol; no pair holds it


def message(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The fields of a protocol buffer message: number and value (integers, or bytes for all else)."""
    at = 0

    def integer() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = integer()
        if key & 7 == 0:
            yield key >> 3, integer()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or integer()
        yield key >> 3, data[at : at + size]
        at += size


class CharacterMap:
    """The compiled map of a normaliser: a double-array trie of UTF-8 prefixes and their replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size :]
        printable = range(0x20, 0x7F)
        # Runs of printable ASCII are copied whole unless the map changes any of them.
        self.copied = None if self.units and self._has_key(printable) else re.compile(rb"[ -~]+(?![\x80-\xff])")

    def _step(self, node: int, byte: int) -> tuple[int, int | None] | None:
        """The node after ``byte`` and, if a prefix ends there, the place of its replacement; None if no prefix goes on."""
        node ^= byte
        if node >= len(self.units) or self.units[node] & 0x800000FF != byte:
            return None
        unit = self.units[node]
        node ^= (unit >> 10) << ((unit & 0x200) >> 6)
        return node, self.units[node] & 0x7FFFFFFF if unit >> 8 & 1 else None

    def _root(self) -> int:
        return (self.units[0] >> 10) << ((self.units[0] & 0x200) >> 6)

    def _has_key(self, alphabet: range) -> bool:
        nodes = [self._root()]
        while nodes:
            node = nodes.pop()
            for found in filter(None, (self._step(node, byte) for byte in alphabet)):
                if found[1] is not None:
                    return True
                nodes.append(found[0])
        return False

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest prefix of the map at ``at``."""
        node, best = self._root(), None
        for end in range(at, len(text)):
            found = self._step(node, text[end])
            if found is None:
                break
            node, value = found
            if value is not None:
                best = end + 1 - at, value
        if best is None:
            return None
        return best[0], self.replacements[best[1] : self.replacements.index(0, best[1])]

    def leading_spaces(self, text: bytes) -> int:
        """How many bytes at the start of ``text`` map to spaces."""
        at = 0
        while at < len(text):
            length, part = (self.longest_prefix(text, at) if self.units else None) or (1, text[at : at + 1])
            if part != b" ":
                break
            at += length
        return at

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The mapped text and, for each of its bytes, the place in ``text`` it came from."""
        if not self.units:
            return text, np.arange(len(text))
        parts, origins, at = [], [], 0
        while at < len(text):
            run = self.copied and self.copied.match(text, at)
            prefix = None if run else self.longest_prefix(text, at)
            if prefix:
                length, part = prefix
                origins.append(np.full(len(part), at))
            else:
                # A character that the map leaves alone is as long as its first byte says.
                length = run.end() - at if run else 1 + sum(text[at] >= first for first in (0xC0, 0xE0, 0xF0))
                part = text[at : at + length]
                origins.append(np.arange(at, at + length))
            parts.append(part)
            at += length
        return b"".join(parts), np.concatenate(origins) if origins else np.arange(0)


class PieceModel:
    """A byte-pair model with byte fallback, read from the bytes of a SentencePiece model file."""

    def __init__(self, data: bytes):
        pieces, settings = [], {}
        for number, value in message(data):
            if number == 1:
                piece = dict(message(value))
                pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
            elif isinstance(value, bytes):
                settings[number] = settings.get(number, {}) | dict(message(value))
        trainer, normaliser = settings.get(2, {}), settings.get(3, {})
        kinds = {kind for _, _, kind in pieces}
        if trainer.get(3) != 2 or not trainer.get(35) or trainer.get(24) or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("only byte-pair models with byte fallback and without user-defined pieces are supported")
        self.map = CharacterMap(normaliser.get(2, b""))
        self.add_prefix, self.trim, self.escape = (bool(normaliser.get(number, 1)) for number in (3, 4, 5))
        self.ids = {piece: i for i, (piece, _, kind) in enumerate(pieces) if kind == NORMAL}
        self.costs = {piece: -score for piece, score, kind in pieces if kind == NORMAL}
        self.byte_ids = {int(piece[3:5], 16): i for i, (piece, _, kind) in enumerate(pieces) if kind == BYTE}
        self.end_id = trainer.get(42, 2)
        unknown = trainer.get(44, " ⁇ ".encode())
        self.surfaces = [piece.replace(SPACE, " ").encode() for piece, _, _ in pieces]
        for i, (piece, _, kind) in enumerate(pieces):
            if kind != NORMAL:
                self.surfaces[i] = {UNKNOWN: unknown, CONTROL: b"", BYTE: bytes([int(piece[3:5], 16)]) if kind == BYTE else b""}[kind]
        inner = set().union(*(piece for piece in self.ids if len(piece) > 1))
        alone = re.escape("".join(chr(c) for c in range(128) if chr(c) not in inner))
        across = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        # No piece reaches from one of these parts into the next.
        self.words = re.compile("(?s).+" if across else f"[{alone}]|{SPACE}*[^{SPACE}{alone}]+|{SPACE}+").findall

        self.sizes = np.array([len(piece.encode()) for piece, _, _ in pieces], "<i4")
        splits = [(self.symbol(p[:i]), self.symbol(p[i:]), i_of_p, self.costs[p]) for p, i_of_p in self.ids.items() for i in range(1, len(p))]
        table = np.array([(a << 32 | b, piece, cost) for a, b, piece, cost in splits if a is not None and b is not None],
                         [("pair", np.int64), ("piece", np.int64), ("cost", np.float64)])
        table.sort(order="pair")
        self.pairs, self.pair_piece, self.pair_cost = (np.ascontiguousarray(table[name]) for name in ("pair", "piece", "cost"))

    def symbol(self, text: str) -> int | None:
        """The id of a piece; other characters have numbers after all ids, longer texts none."""
        return self.ids.get(text, len(self.surfaces) + ord(text) if len(text) == 1 else None)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text as the merges see it, and for each of its bytes, and its end, the byte of ``text`` it came from."""
        raw = text.encode()
        start = self.map.leading_spaces(raw) if self.trim else 0
        if start == len(raw):
            return "", np.array([start])
        mapped, origin = self.map.apply(raw[start:])
        letters, origin = np.frombuffer(mapped, np.uint8), origin + start
        space = letters == 0x20
        if self.trim:
            kept = ~(space & np.r_[True, space[:-1]][: len(space)])
            letters, origin, space = letters[kept], origin[kept], space[kept]
        normal, mark = letters.tobytes().decode(), SPACE if self.escape else " "
        if self.escape:
            normal, origin = normal.replace(" ", SPACE), np.repeat(origin, np.where(space, 3, 1))
        if self.add_prefix:
            normal, origin = mark + normal, np.r_[np.full(len(mark.encode()), start), origin]
        origin = np.append(origin, len(raw))
        if self.trim:
            length = len(normal)
            normal = normal.rstrip(mark)
            origin = origin[: len(origin) - (length - len(normal)) * len(mark.encode())]
        return normal, origin

    def merge(self, word: str) -> list[str]:
        """Join the adjacent symbols that make the best piece, the leftmost among equals, until none do."""
        symbols, costs = list(word), self.costs
        before, after = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        waiting = []
        for i in range(len(word) - 1):
            if (cost := costs.get(word[i : i + 2])) is not None:
                waiting.append((cost, i, i + 1, 2))
        heapify(waiting)
        while waiting:
            _, left, right, length = heappop(waiting)
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != length:
                continue
            symbols[left] += symbols[right]
            symbols[right] = ""
            following = after[left] = after[right]
            if following < len(word):
                before[following] = left
            for a, b in ((before[left], left), (left, following)):
                if a >= 0 and b < len(word) and (cost := costs.get(symbols[a] + symbols[b])) is not None:
                    heappush(waiting, (cost, a, b, len(symbols[a]) + len(symbols[b])))
        return [s for s in symbols if s]

    def encode_word(self, word: str) -> tuple[bytes, bytes]:
        """Ids of a word's pieces and their lengths in UTF-8 bytes, both as 32-bit integers; unknown characters become bytes."""
        ids, lengths = [], []
        for piece in self.merge(word):
            raw = piece.encode()
            known = self.ids.get(piece)
            ids += [self.byte_ids[b] for b in raw] if known is None else [known]
            lengths += [1] * len(raw) if known is None else [len(raw)]
        return np.array(ids, "<i4").tobytes(), np.array(lengths, "<i4").tobytes()

    def pair_costs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cost and id of the piece that each pair of symbols makes; the cost is infinite where there is none."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_cost[at], np.inf), self.pair_piece[at]

    def encode_words(self, words: list[str], width: int) -> Iterator[tuple[str, tuple[bytes, bytes]]]:
        """The same for many words of at most ``width`` characters, a row each, that all take a merge at a time."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        distinct, place = np.unique(letters, return_inverse=True)
        symbols = np.full((len(words), width + 1), NONE)
        symbols[:, :width][np.arange(width) < lengths[:, None]] = np.array([self.symbol(chr(c)) for c in distinct])[place]
        costs, made = self.pair_costs(symbols[:, :-1], symbols[:, 1:])
        done, rows = symbols.copy(), np.arange(len(words))
        while len(rows):
            at = costs.argmin(1)
            open_rows = np.isfinite(costs[np.arange(len(rows)), at])
            done[rows[~open_rows]] = symbols[~open_rows]
            rows, symbols, costs, made, at = (x[open_rows] for x in (rows, symbols, costs, made, at))
            each, columns = np.arange(len(rows)), np.arange(width + 1)
            merged = made[each, at]
            # The symbols after the pair, and their costs, move one place to the left.
            shifted = np.minimum(columns + (columns > at[:, None]), width)
            symbols = np.take_along_axis(symbols, shifted, 1)
            symbols[:, -1], symbols[each, at] = NONE, merged
            costs, made = (np.take_along_axis(x, shifted[:, :-1].clip(max=width - 1), 1) for x in (costs, made))
            costs[:, -1] = np.inf
            for left in (np.maximum(at - 1, 0), np.minimum(at, width - 1)):
                costs[each, left], made[each, left] = self.pair_costs(symbols[each, left], symbols[each, left + 1])
        kept = done != NONE
        unknown = (kept & (done >= len(self.surfaces))).any(1)
        ids = np.where(kept & ~unknown[:, None], done, 0)[kept].astype("<i4")
        sizes, ends = self.sizes[ids].tobytes(), (np.cumsum(kept.sum(1)) * 4).tolist()
        ids = ids.tobytes()
        for word, start, end, odd in zip(words, [0, *ends], ends, unknown.tolist()):
            yield word, self.encode_word(word) if odd else (ids[start:end], sizes[start:end])

    def learn(self, words: set[str], known: dict[str, tuple[bytes, bytes]]) -> None:
        """Add the encodings of ``words`` to ``known``, forgetting the older half of it when it is full."""
        if len(known) > KNOWN_WORDS:
            for old in list(known)[: len(known) // 2]:
                del known[old]
        by_width: dict[int, list[str]] = {}
        for word in words.difference(known):
            by_width.setdefault(next((w for w in WIDTHS if len(word) <= w), 0), []).append(word)
        for word in by_width.pop(0, []):
            known[word] = self.encode_word(word)
        for width, some in by_width.items():
            for at in range(0, len(some), ROWS_AT_ONCE):
                known.update(self.encode_words(some[at : at + ROWS_AT_ONCE], width))

    def encode_all(self, texts: list[str], known: dict[str, tuple[bytes, bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text with the end id, and their bounds: token i covers the bytes bounds[i] to bounds[i + 1] of the text.

        ``known`` keeps encoded words between calls.
        """
        at = 0
        while at < len(texts):
            chars, part = 0, []
            while at < len(texts) and chars < CHARS_AT_ONCE:
                normal, origin = self.normalise(texts[at])
                part.append((self.words(normal), origin))
                chars, at = chars + len(normal), at + 1
            self.learn(set().union(*(words for words, _ in part)), known)
            for words, origin in part:
                found = list(map(known.__getitem__, words))
                ids = np.frombuffer(b"".join([ids for ids, _ in found]), "<i4")
                lengths = np.frombuffer(b"".join([lengths for _, lengths in found]), "<i4")
                bounds = origin[np.r_[0, np.cumsum(lengths)]]
                yield np.append(ids, np.int32(self.end_id)), np.append(bounds, bounds[-1]).astype(np.int32)

    def encode(self, text: str, known: dict[str, tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and bounds of one text; see :meth:`encode_all`."""
        return next(self.encode_all([text], known))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts first; bytes that are not UTF-8 become U+FFFD."""
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ") if self.add_prefix else text


def load(path: str) -> PieceModel:
    """Read a model file on the driver; it is then sent to the tasks, its size being that of the file."""
    with open(path, "rb") as file:
        return PieceModel(file.read())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, model: PieceModel, text: str = "text", ids: str = "ids", bounds: str = "bounds") -> DataFrame:
    """``docs`` with ``text`` replaced by its token ids, an end id last, and their bounds in the text's UTF-8 bytes.

    Token i covers the bytes from bounds[i] to bounds[i + 1]. Null and empty texts have
    the end id only. Columns already named like ``ids`` or ``bounds`` are replaced.
    """
    others = [c for c in docs.columns if c not in (text, ids, bounds)]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    numbers = F.array().cast("array<int>")
    schema = docs.select(*others, numbers.alias(ids), numbers.alias(bounds)).schema

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[bytes, bytes]] = {}
        for batch in small_batches(batches):
            found = list(shared.value.encode_all([t or "" for t in batch[text]], known))
            new = {name: pd.Series([f[i] for f in found], batch.index, object) for i, name in enumerate((ids, bounds))}
            yield batch[others].assign(**new)

    return docs.mapInPandas(each, schema)


def decode(encoded: DataFrame, model: PieceModel, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with its ``ids`` replaced by the text they stand for; null ids give an empty text. A column named like ``text`` is replaced."""
    others = [c for c in encoded.columns if c not in (ids, text)]
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    schema = encoded.select(*others, F.lit("").alias(text)).schema

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            texts = [shared.value.decode([] if i is None else i.tolist()) for i in batch[ids]]
            yield batch[others].assign(**{text: pd.Series(texts, batch.index, object)})

    return encoded.mapInPandas(each, schema)


def piece_round_trip(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Per document its number of tokens, digests of the ids and of the text decoded from them, and the bytes they cover."""
    pieces = load(model or default_model())
    encoded = encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), pieces).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        (F.element_at("bounds", -1) - F.element_at("bounds", 1)).cast("long").alias("covered_bytes"),
        "ids",
    )
    return decode(encoded, pieces).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"), "covered_bytes"
    )

"""Encoding and decoding with a SentencePiece BPE vocabulary by suffix-array matching.

The distinct words of a batch of texts are laid end to end and indexed by a suffix array. Every piece of
the vocabulary is looked up once by binary search, which gives all places where it occurs. Sorted by
position and length, these occurrences are the edges of a lattice. Words are then relaxed: of all edges
that span two neighbouring symbols the one with the best score merges them, until no edge does.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NONE = -1
LONG_WORD = 200


class Vocabulary:
    """The pieces of a model file: their texts, scores and bytes."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p, size = self.processor, self.processor.get_piece_size()
        texts = [p.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))]
        if any(re.search(f"[^{SPACE}]{SPACE}", texts[i]) for i in plain):
            raise ValueError("pieces that reach over a word's end aren't supported")
        self.ids = np.array(plain, np.int32)
        self.pieces = [texts[i] for i in plain]
        self.longest = max(map(len, self.pieces))
        self.rank = np.zeros(size, np.int64)  # 0 merges first
        scores = np.array([p.get_score(i) for i in plain])
        self.rank[self.ids] = np.unique(-scores, return_inverse=True)[1]
        self.byte_ids = {int(texts[i][1:-1], 16): i for i in range(size) if p.is_byte(i)}
        self.unknown = p.unk_id()
        self.output = [b"" if p.is_control(i) else bytes([int(texts[i][1:-1], 16)]) if p.is_byte(i) else
                       " ⁇ ".encode() if p.is_unknown(i) else texts[i].replace(SPACE, " ").encode() for i in range(size)]

    def spell(self, sign: str) -> list[int]:
        """The ids of a sign that is no piece: its bytes, or the unknown piece in a model without bytes."""
        data = sign.encode("utf-8", "replace")
        return [self.byte_ids[b] for b in data] if self.byte_ids else [self.unknown]


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Places ordered by the `depth` signs that begin there.

    The first round sorts by as many signs as fit into a number, each further one by twice as many.
    """
    signs, rank = np.unique(codes, return_inverse=True)
    bits = int(len(signs)).bit_length()
    length = min(depth, 62 // bits)
    key = np.zeros(len(codes), np.int64)
    for k in range(length):
        key <<= bits
        key[:len(codes) - k] |= rank[k:] + 1
    while True:
        order = np.argsort(key)
        if length >= depth:
            return order
        rank = np.zeros(len(codes), np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) > 0)
        key = rank * (len(codes) + 1)
        key[:-length] += rank[length:] + 1
        length *= 2


def occurrences(codes: np.ndarray, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(place, piece) of every occurrence of every piece, by binary search of all pieces side by side."""
    depth = max(map(len, pieces))
    order = suffix_array(codes, depth)
    signs = np.zeros((len(pieces), depth), np.int64)
    for row, piece in enumerate(pieces):
        signs[row, :len(piece)] = [ord(c) for c in piece]
    padded = np.concatenate((codes.astype(np.int64), np.zeros(depth, np.int64)))
    low, high = np.zeros(len(pieces), np.int64), np.full(len(pieces), len(codes))
    for k in range(depth):
        rows = np.flatnonzero((signs[:, k] > 0) & (low < high))
        borders = []
        for bound in (signs[rows, k], signs[rows, k] + 1):
            a, b = low[rows].copy(), high[rows].copy()
            while (a < b).any():
                middle = (a + b) // 2
                less = (a < b) & (padded[order[np.minimum(middle, len(order) - 1)] + k] < bound)
                a, b = np.where(less, middle + 1, a), np.where(less | (a >= b), b, middle)
            borders.append(a)
        low[rows], high[rows] = borders
    count = np.maximum(high - low, 0)
    piece = np.repeat(np.arange(len(pieces)), count)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
    return order[low[piece] + within], piece


def encode_words(words: list[str], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all words in turn, where each word's ids begin)."""
    codes = np.frombuffer("\0".join(words).encode("utf-32-le", "replace") + b"\0\0\0\0", np.uint32)
    place, piece = occurrences(codes, vocab.pieces)
    width = vocab.longest + 1
    length = np.array([len(p) for p in vocab.pieces])
    edges = np.full(len(codes) * width, NONE, np.int32)  # by position, then length
    edges[place * width + length[piece]] = vocab.ids[piece]

    start = np.flatnonzero(codes).astype(np.int32)
    word = np.cumsum(codes == 0, dtype=np.int32)[start]
    end = start + 1
    done = []
    sizes = np.bincount(word, minlength=len(words))
    for w in np.flatnonzero(sizes > LONG_WORD):
        own = slice(*np.searchsorted(word, [w, w + 1]))
        done.append(_merge_long(start[own], int(w), edges, width, vocab.rank))
    short = sizes[word] <= LONG_WORD
    start, end, word = start[short], end[short], word[short]
    while len(start):
        span = end[1:] - start[:-1]
        pairs = np.flatnonzero((word[1:] == word[:-1]) & (span < width))
        joint = edges[start[pairs] * width + span[pairs]]
        pairs, joint = pairs[joint >= 0], joint[joint >= 0]
        order = vocab.rank[joint] << 32 | np.arange(len(pairs))
        first = np.flatnonzero(np.diff(word[pairs], prepend=-1))
        chosen = pairs[np.minimum.reduceat(order, first) & 0xFFFFFFFF] if len(pairs) else pairs
        open_words = np.zeros(len(words), bool)
        open_words[word[chosen]] = True
        end[chosen] = end[chosen + 1]
        kept = np.ones(len(start), bool)
        kept[chosen + 1] = False
        settled = kept & ~open_words[word]
        done.append((start[settled], end[settled], word[settled]))
        kept &= ~settled
        start, end, word = start[kept], end[kept], word[kept]
    start, end, word = (np.concatenate(x) for x in zip(*done)) if done else (start, end, word)
    order = np.argsort(start)
    start, end, word = start[order], end[order], word[order]
    ids = edges[start * width + end - start]
    if (ids == NONE).any():
        spelled = [vocab.spell(chr(codes[s])) if i == NONE else [i] for s, i in zip(start, ids.tolist())]
        word = np.repeat(word, [len(x) for x in spelled])
        ids = np.array([i for x in spelled for i in x], np.int32)
    return ids, np.searchsorted(word, np.arange(len(words) + 1))


def _merge_long(start: np.ndarray, word: int, edges: np.ndarray, width: int, rank: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same merges for one long word, with the best edge taken from a heap."""
    base, n = int(start[0]), len(start)
    end, before = list(range(1, n + 1)), list(range(-1, n))
    queue: list[tuple[int, int, int]] = []

    def offer(a: int) -> None:
        b = end[a] if a >= 0 else n
        if b < n and end[b] - a < width and (i := edges[(base + a) * width + end[b] - a]) >= 0:
            heapq.heappush(queue, (int(rank[i]), a, end[b]))

    for a in range(n):
        offer(a)
    gone = [False] * (n + 1)
    while queue:
        _, a, stop = heapq.heappop(queue)
        if gone[a] or end[a] >= n or end[end[a]] != stop:
            continue
        gone[end[a]] = True
        end[a] = stop
        before[stop] = a
        offer(a)
        offer(before[a])
    left = np.array([a for a in range(n) if not gone[a]])
    return base + left, base + np.array([end[a] for a in left]), np.full(len(left), word)


def encode_texts(texts: list[str | None], vocab: Vocabulary, most_chars: int = 400_000) -> Iterator[np.ndarray]:
    """The piece ids of each text. Every distinct word is encoded once, in slices of about `most_chars` signs."""
    words: dict[str, int] = {}
    rows = [np.array([words.setdefault(w, len(words)) for w in WORD.findall(vocab.processor.normalize(t))], np.int32)
            if t else np.zeros(0, np.int32) for t in texts]
    ids, counts, part, size = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [], 0
    for word in words:
        part.append(word)
        size += len(word)
        if size >= most_chars:
            _append(ids, counts, encode_words(part, vocab))
            part, size = [], 0
    if part:
        _append(ids, counts, encode_words(part, vocab))
    words.clear()
    ids, counts = np.concatenate(ids), np.concatenate(counts)
    begin = np.cumsum(counts) - counts
    for row in rows:
        n = counts[row]
        yield ids[np.repeat(begin[row] - (np.cumsum(n) - n), n) + np.arange(n.sum())]


def _append(ids: list, counts: list, encoded: tuple[np.ndarray, np.ndarray]) -> None:
    ids.append(encoded[0])
    counts.append(np.diff(encoded[1]))


def decode_ids(ids: np.ndarray, vocab: Vocabulary) -> str:
    """The text of piece ids; the space put before every text at encoding is taken off."""
    text = b"".join([vocab.output[i] for i in ids]).decode("utf-8", "replace")
    return text.removeprefix(" ")


def encode(text: Column, model: bytes) -> Column:
    """array<int> of piece ids, the same as the model's own encoder gives; none for null and empty texts."""
    @F.pandas_udf("array<int>")
    def pieces(texts: pd.Series) -> pd.Series:
        return pd.Series(list(encode_texts(texts.tolist(), vocabulary(model))))
    return pieces.asNondeterministic()(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of an array of piece ids; null stays null."""
    @F.pandas_udf("string")
    def text(rows: pd.Series) -> pd.Series:
        vocab = vocabulary(model)
        return pd.Series([None if r is None else decode_ids(r, vocab) for r in rows], dtype=object)
    return text(ids)


def tokenize_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, piece_ids, n_pieces, round_trip) of every document.

    `round_trip` says whether decoding gives the text back exactly; a null text counts as an empty one.
    The model file is read once here and sent to the tasks, a few hundred kilobytes for any vocabulary.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def code(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocab = vocabulary(model)
        for frame in frames:
            encoded = encode_texts(frame["text"].tolist(), vocab)
            for low in range(0, len(frame), 1000):  # a batch's ids are larger than its texts: hand them on in parts
                part = frame.iloc[low:low + 1000]
                ids = list(islice(encoded, len(part)))
                same = [decode_ids(i, vocab) == (t or "") for i, t in zip(ids, part["text"])]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "piece_ids": ids, "n_pieces": [len(i) for i in ids], "round_trip": same})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(code, f"doc_id {kind}, piece_ids array<int>, n_pieces int, round_trip boolean")

"""Byte-pair encoding and decoding with a word-based vocabulary file, batched in numpy.

The distinct words of many texts are laid out as one flat array of symbols. In every
round each word merges its pair of lowest rank, which is found for all neighbours at once
by binary search in the sorted merge table. Texts are then put together from their words.
The files are those of the tokenizers library whose words end in a suffix; results equal
that library's without added special tokens at the ends.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NONE = np.iinfo(np.int64).max
CACHE_WORDS = 300_000
SLICE_CHARS = 2_000_000


class WordBpe:
    """Encoder and decoder for one vocabulary file (its content as JSON text)."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        self.vocab: dict[str, int] = spec["model"]["vocab"]
        self.suffix: str = spec["model"]["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.vocab | self.special).items()}
        self._special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self._marks = {t[0] for t in self.special}
        self._words = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        merges = [(self.vocab[a], self.vocab[b], self.vocab[a + b]) for a, b in
                  (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])]
        table = np.array(merges, np.int64).reshape(-1, 3)
        keys = table[:, 0] << 32 | table[:, 1]
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks, self._made = keys[order], order, table[:, 2]
        # Printable stand-ins for the 256 byte values: visible Latin-1 characters keep their own.
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in own]
        letter = {b: chr(b) for b in own} | {b: chr(256 + k) for k, b in enumerate(others)}
        self._inner = np.array([self.vocab.get(letter[b], -1) for b in range(256)], np.int64)
        self._last = np.array([self.vocab.get(letter[b] + self.suffix, -1) for b in range(256)], np.int64)
        size = max(self.tokens) + 1
        self._numerals = _Ragged([str(i).encode() + b" " for i in range(size)])
        self._texts = _Ragged([self.tokens[i].encode() + b" " if i in self.tokens else b"" for i in range(size)])
        # Pieces of text without white space, and where the ids of each stand in ``_ids``.
        self._place: dict[str, int] = {}
        self._ids = _Ragged([])

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The token ids of each text; none for a null or empty one."""
        for ids, cuts in self._slices(texts):
            yield from (ids[a:b] for a, b in zip(cuts[:-1], cuts[1:]))

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts joined by spaces, special tokens included. Unknown ids are skipped."""
        return self._texts.take(ids)[0].tobytes()[:-1].decode()

    def digests(self, texts: Iterable[str | None]) -> Iterator[tuple[int, str, str]]:
        """Per text: number of tokens, SHA-256 of its ids in decimal and of its decoded text."""
        for ids, cuts in self._slices(texts):
            written = []
            for table in (self._numerals, self._texts):
                data, at = table.take(ids)
                whole, at = data.tobytes(), at[cuts].tolist()
                written.append([hashlib.sha256(whole[a:max(a, b - 1)]).hexdigest() for a, b in zip(at[:-1], at[1:])])
            yield from zip(np.diff(cuts).tolist(), *written)

    def _slices(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of some texts together, and where each text's begin."""
        waiting: list[list[str]] = []
        size = 0
        for text in texts:
            waiting.append(_pieces(text or ""))
            size += len(text or "")
            if size > SLICE_CHARS:
                yield self._encoded(waiting)
                waiting, size = [], 0
        yield self._encoded(waiting)

    def _encoded(self, waiting: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        self._learn(set().union(*waiting))
        cuts = np.cumsum([0, *map(len, waiting)])
        places = np.fromiter(map(self._place.__getitem__, chain.from_iterable(waiting)), np.int64, cuts[-1])
        ids, at = self._ids.take(places)
        return ids, at[cuts]

    def _learn(self, pieces: set[str]) -> None:
        """Encode what isn't known yet; of a full cache, only pieces in use now stay."""
        if len(self._place) > CACHE_WORDS:
            used = list(pieces.intersection(self._place))
            ids, at = self._ids.take(np.fromiter(map(self._place.__getitem__, used), np.int64, len(used)))
            self._place, self._ids = dict(zip(used, range(len(used)))), _Ragged([])
            self._ids.add(ids, at)
        new = list(pieces.difference(self._place))
        words: list[str] = []
        fixed: dict[int, int] = {}
        ends = [0]
        for piece in new:
            at = 0
            if not self._marks.isdisjoint(piece):
                for m in self._special.finditer(piece):
                    words += self._split(piece[at:m.start()])
                    fixed[len(words)] = self.special[m[0]]
                    words.append("")
                    at = m.end()
            words += self._split(piece[at:])
            ends.append(len(words))
        ids, cuts = self._merged(words, fixed)
        self._place.update(zip(new, range(len(self._place), len(self._place) + len(new))))
        self._ids.add(ids, cuts[ends])

    def _split(self, piece: str) -> list[str]:
        """The words of a piece without white space: composed, in lower case, letter by letter."""
        plain = (piece if piece.isascii() else unicodedata.normalize("NFC", piece).replace("Σ", "σ")).lower()
        if plain.isalpha():
            return [plain]
        if plain[:-1].isalpha() and plain[-1] in ".,;:!?":
            return [plain[:-1], plain[-1]]
        return self._words.findall(plain)

    def _merged(self, words: list[str], fixed: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words after all merges, and where each word's begin.

        ``fixed`` gives the id of words that are special tokens.
        """
        encoded = [w.encode("utf-8", "replace") for w in words]
        sizes = np.fromiter(map(len, encoded), np.int64, len(words))
        data = np.frombuffer(b"".join(encoded), np.uint8)
        symbol, word = self._inner[data], np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes)[sizes > 0] - 1
        symbol[ends] = self._last[data[ends]]
        symbol, word = symbol[symbol >= 0], word[symbol >= 0]
        done = [(np.array(list(fixed), np.int64), np.array(list(fixed.values()), np.int64))]
        while len(symbol):
            rank = self._rank(symbol[:-1], symbol[1:])
            rank[word[:-1] != word[1:]] = _NONE
            rank = np.append(rank, _NONE)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            size = np.diff(np.append(first, len(word)))
            least = np.repeat(np.minimum.reduceat(rank, first), size)
            active = least < _NONE
            done.append((word[~active], symbol[~active]))
            # Of overlapping pairs, as in a run of one letter, every second one merges.
            hit = active & (rank == least)
            run = np.flatnonzero(hit & ~np.append(False, hit[:-1]))
            at = np.flatnonzero(hit)
            at = at[(at - run[np.searchsorted(run, at, "right") - 1]) % 2 == 0]
            symbol[at] = self._made[rank[at]]
            active[at + 1] = False
            symbol, word = symbol[active], word[active]
        owner, ids = np.concatenate([d[0] for d in done]), np.concatenate([d[1] for d in done])
        order = np.argsort(owner, kind="stable")
        return ids[order], np.searchsorted(owner[order], np.arange(len(words) + 1))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], _NONE)


class _Ragged:
    """Rows of different lengths in one flat array."""

    def __init__(self, rows: list[bytes]) -> None:
        self._data = np.frombuffer(b"".join(rows), np.uint8) if rows else np.zeros(0, np.int32)
        self._at = np.cumsum([0, *map(len, rows)])

    def add(self, data: np.ndarray, at: np.ndarray) -> None:
        """Append rows that begin at ``at``, whose last entry is their end."""
        self._at = np.concatenate((self._at, at[1:] + self._at[-1]))
        self._data = np.concatenate((self._data, data.astype(self._data.dtype)))

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The given rows, one after the other, and where each begins."""
        starts, sizes = self._at[rows], self._at[rows + 1] - self._at[rows]
        at = np.concatenate(([0], np.cumsum(sizes)))
        return self._data[np.repeat(starts - at[:-1], sizes) + np.arange(at[-1])], at


def _pieces(text: str) -> list[str]:
    """The text cut at Unicode white space; four control characters that Python counts as such are not."""
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return regex.findall(r"\P{White_Space}+", text)
    return text.split()


@lru_cache(maxsize=2)
def _codec(name: str) -> WordBpe:
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return WordBpe(f.read())


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the text's token ids as ``array<int>`` in place of the text column.

    ``vocabulary`` is the path of the vocabulary file, which goes to every worker. A null or
    empty text has no ids. All other columns stay as they are.
    """
    name = _shared(docs, vocabulary)
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    texts = docs.select(F.struct(*kept).alias("row") if kept else F.lit(None).alias("row"), F.col(f"`{text_col}`").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array(list(_codec(name).encode(t.as_py() for t in batch["text"])), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["row"], ids], ["row", "ids"])

    kind = texts.schema["row"].dataType.simpleString()
    out = texts.mapInArrow(encode, f"row {kind}, ids array<int>")
    return out.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c != text_col], F.col("ids").alias(ids_col))


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row of ``docs (doc_id, text)``.

    The digests cover the ids in decimal, joined by spaces, and the text decoded from them,
    to compare an encoded corpus without storing it.
    """
    name = _shared(docs, vocabulary)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_codec(name).digests(t.as_py() for t in batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.string())))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _shared(docs: DataFrame, vocabulary: str) -> str:
    docs.sparkSession.sparkContext.addFile(vocabulary)
    return vocabulary.rsplit("/", 1)[-1]

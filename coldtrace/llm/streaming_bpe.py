"""Byte-level BPE as a streaming transducer, and back from token ids to text.

A token can still change while bytes behind it are unknown: a later byte may take part in a
merge that is listed earlier. How far that reaches follows from the merge list alone. Token
``uv`` needs ``v`` to be free when its turn comes. So it needs to see as far as ``v`` itself does,
and as far as every earlier merge of ``v`` with a token to its right. One pass over the list adds this up
to a lookahead for every token, 119 bytes at most for a common list of 50,000 merges.

The encoder reads a text in pieces, holds the last characters whose word isn't certain, and gives
out a token as soon as its lookahead is filled. Even a word without end takes constant memory.
"""

from __future__ import annotations

import codecs
import json
from array import array
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.llm.worker_state import kept_in_worker

#: How byte-level tokenizers of this family split a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: How a word of each kind goes on.
RUNS = [regex.compile(p) for p in (r"\p{L}+", r"\p{N}+", r"[^\s\p{L}\p{N}]+", r"\s+(?!\S)")]
#: Characters behind a word that can still change it.
WORD_LOOKAHEAD = 2
PIECE_CHARS = 1 << 16
#: Characters that are read before their new words are encoded together.
GROUP_CHARS = 1 << 19
#: A longer word is encoded by itself, while it is read if it goes on.
LONG_WORD = 1 << 8
MAX_KNOWN_WORDS = 3 << 17
#: Type code of 32-bit token ids.
ID_CODE = "i"
ID_BYTES = 4


def letters_of_bytes() -> list[str]:
    """The printable character by which tokenizer files write each byte.

    Visible Latin-1 characters stand for themselves, the other bytes for U+0100 and onwards.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class MergeList:
    """Merges of a byte-level BPE tokenizer with the lookahead of every token."""

    def __init__(self, vocab: dict[str, int], merges: Iterable[tuple[str, str]], special: dict[str, int] | None = None):
        letters = letters_of_bytes()
        byte_of = {letter: b for b, letter in enumerate(letters)}
        special = special or {}
        self.bytes = {i: bytes(map(byte_of.__getitem__, token)) for token, i in vocab.items()}
        self.single = np.array([vocab[letter] for letter in letters], np.int64)
        self.rank: dict[tuple[int, int], int] = {}
        self.lookahead = dict.fromkeys(vocab.values(), 0)
        made = []
        for first, second in merges:
            left, right, token = vocab[first], vocab[second], vocab[first + second]
            self.rank[left, right] = len(made)
            made.append(token)
            sees = self.lookahead[right]
            self.lookahead[token] = max(self.lookahead[token], sees)
            self.lookahead[left] = max(self.lookahead[left], len(self.bytes[right]) + sees)
        self.made = np.array(made, np.int64)
        keys = np.array([(left << 32) + right for left, right in self.rank] + [np.iinfo(np.int64).max])
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        self.block = 2 * (max(map(len, self.bytes.values())) + max(self.lookahead.values()))
        self.bytes |= {i: token.encode() for token, i in special.items()}
        self.special = special
        self.find_special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.margin = max(WORD_LOOKAHEAD, *(len(token) - 1 for token in special), 0)
        self.words = KnownWords(self)

    @classmethod
    def from_file(cls, path: str) -> MergeList:
        """Read a ``tokenizer.json`` with a byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        pairs = (tuple(p.split(" ")) if isinstance(p, str) else tuple(p) for p in spec["model"]["merges"])
        return cls(spec["model"]["vocab"], pairs, {t["content"]: t["id"] for t in spec["added_tokens"]})

    def merge(self, data: bytes) -> list[int]:
        """Token ids of ``data``: the earliest listed pair is merged first, from left to right."""
        ids = self.single[np.frombuffer(data, np.uint8)].tolist()
        rank, never = self.rank.get, len(self.made)
        ranks = list(map(rank, zip(ids, ids[1:]), repeat(never)))
        while ranks and (first := min(ranks)) < never:
            at = ranks.index(first)
            token = ids[at] = int(self.made[first])
            del ids[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank((ids[at - 1], token), never)
            if at < len(ranks):
                ranks[at] = rank((token, ids[at + 1]), never)
        return ids

    def ranks_at(self, ids: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Place in the merge list of the pairs that begin ``at``, or its length for none."""
        after = np.minimum(at + 1, len(ids) - 1)
        keys = (ids[at] << 32) + ids[after]
        found = np.searchsorted(self.keys, keys)
        listed = (self.keys[found] == keys) & (owner[at] == owner[after]) & (after > at)
        return np.where(listed, self.by_key[found], len(self.made))

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """32-bit ids of many words: in each round, every word merges its earliest listed pair."""
        ids = self.single[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), list(map(len, words)))
        ranks = self.ranks_at(ids, owner, np.arange(len(ids)))
        done = []
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            first = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ids)))
            goes_on = first < len(self.made)
            done.append((owner[~goes_on], ids[~goes_on]))
            ids, owner, ranks, first = ids[goes_on], owner[goes_on], ranks[goes_on], first[goes_on]
            at = np.flatnonzero(ranks == first)
            at = at[np.diff(owner[at], prepend=-1) > 0]
            ids[at] = self.made[ranks[at]]
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            ids, owner, ranks = ids[kept], owner[kept], ranks[kept]
            at -= np.arange(len(at))
            for changed in (at, at[at > 0] - 1):
                ranks[changed] = self.ranks_at(ids, owner, changed)
        owner, ids = (np.concatenate(x) for x in zip(*done))
        data = ids[np.argsort(owner, kind="stable")].astype(ID_CODE).tobytes()
        ends = (np.cumsum(np.bincount(owner, minlength=len(words))) * ID_BYTES).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def stable(self, data: bytes) -> tuple[list[int], int]:
        """The first tokens of ``data`` that no byte behind it can change, and their length."""
        ids, end = self.merge(data), 0
        for n, token in enumerate(ids):
            size = len(self.bytes[token])
            if end + size + self.lookahead[token] > len(data):
                return ids[:n], end
            end += size
        return ids, end

    def run(self, data: bytes, last: bool) -> tuple[bytes, bytes]:
        """Ids of the certain tokens of a word's bytes, and the bytes that are left."""
        found = array(ID_CODE)
        while len(data) > self.block:
            ids, end = self.stable(data[: self.block])
            found.extend(ids)
            data = data[end:]
        if last:
            found.extend(self.merge(data))
            data = b""
        return found.tobytes(), data


class KnownWords(dict):
    """Ids of words, worked out once for each distinct word and many at a time."""

    def __init__(self, merges: MergeList):
        self.merges = merges

    def __missing__(self, ids: bytes) -> bytes:
        return ids

    def ids_of(self, parts: list[str | bytes]) -> list[bytes]:
        """32-bit ids of every word in ``parts``; ids stand for themselves."""
        found = list(map(self.get, parts))
        gaps = [at for at, ids in enumerate(found) if ids is None]
        new = [w for w in {parts[at] for at in gaps} if isinstance(w, str)]
        if len(self) > MAX_KNOWN_WORDS:
            self.clear()
        short = [w for w in new if len(w) <= LONG_WORD]
        if short:
            self.update(zip(short, self.merges.merge_words([w.encode() for w in short])))
        self.update((w, self.merges.run(w.encode(), last=True)[0]) for w in new if len(w) > LONG_WORD)
        for at in gaps:
            found[at] = self[parts[at]]
        return found


class Encoder:
    """Token ids of one text that arrives in pieces."""

    def __init__(self, merges: MergeList):
        self.merges = merges
        self.held = ""
        self.run: regex.Pattern | None = None
        self.run_bytes = b""

    def feed(self, piece: str, last: bool = False) -> bytes:
        """32-bit ids of the tokens that became certain; all of them if ``last``."""
        return b"".join(self.merges.words.ids_of(self.parts(piece, last)))

    def parts(self, piece: str, last: bool = False) -> list[str | bytes]:
        """What became certain: words, and ids of special tokens and of long words."""
        text, out = self.held + piece, []
        while found := self.merges.find_special.search(text):
            out += self._words(text[: found.start()], last=True)
            out.append(array(ID_CODE, [self.merges.special[found[0]]]).tobytes())
            text = text[found.end() :]
        return out + self._words(text, last)

    def _words(self, text: str, last: bool) -> list[str | bytes]:
        """The certain words of ``text``; the others are held."""
        out: list[str | bytes] = []
        self.held = ""
        if self.run:
            goes_on = self.run.match(text)
            end = goes_on.end() if goes_on else 0
            ends_here = last or end + self.merges.margin <= len(text)
            if not ends_here:
                end = max(0, min(end, len(text) - self.merges.margin))
            ids, self.run_bytes = self.merges.run(self.run_bytes + text[:end].encode(), ends_here)
            out.append(ids)
            text = text[end:]
            if not ends_here:
                self.held = text
                return out
            self.run = None
        words = WORDS.findall(text)
        word, size = "", 0
        while not last and words and size < self.merges.margin:
            word = words.pop()
            size += len(word)
        out += words
        if size > LONG_WORD:
            self.run = next(r for r in RUNS if r.match(word[-1]))
            self.run_bytes = word[:2].encode()
            return out + self._words(text[len(text) - size + 2 :], last)
        if size:
            self.held = text[len(text) - size :]
        return out


class Decoder:
    """Text of token ids that arrive in pieces: a character is given out with its last byte."""

    def __init__(self, merges: MergeList):
        self.bytes_of = merges.bytes
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        """Bytes that form no character become U+FFFD; unknown ids are skipped."""
        return self.characters.decode(b"".join(map(self.bytes_of.get, ids, repeat(b""))), last)


def pieces(length: int) -> list[tuple[int, bool]]:
    """Where the pieces of a text of ``length`` begin, and whether each is the last."""
    starts = range(0, length, PIECE_CHARS) or range(1)
    return [(at, at == starts[-1]) for at in starts]


def encode_texts(merges: MergeList, texts: Iterable[str | None]) -> list[bytes]:
    """32-bit ids of whole texts, read in pieces; the new words of many pieces are encoded together."""
    out: list[list[bytes]] = []
    waiting: list[str | bytes] = []
    ends: list[tuple[int, int]] = []
    size = 0

    def encode_waiting() -> None:
        ids, start = merges.words.ids_of(waiting), 0
        for row, end in ends:
            out[row].append(b"".join(ids[start:end]))
            start = end
        waiting.clear()
        ends.clear()

    for row, text in enumerate(texts):
        text, encoder = text or "", Encoder(merges)
        out.append([])
        for at, last in pieces(len(text)):
            piece = text[at : at + PIECE_CHARS]
            waiting += encoder.parts(piece, last)
            ends.append((row, len(waiting)))
            size += len(piece)
            if size >= GROUP_CHARS:
                encode_waiting()
                size = 0
    encode_waiting()
    return [b"".join(ids) for ids in out]


def decode_ids(merges: MergeList, ids: np.ndarray) -> str:
    """Text of all ``ids``, read in pieces."""
    decoder = Decoder(merges)
    return "".join(decoder.feed(ids[at : at + PIECE_CHARS].tolist(), last) for at, last in pieces(len(ids)))


def encode_column(rows: DataFrame, tokenizer_path: str, text: str = "text", name: str = "token_ids") -> DataFrame:
    """``rows`` with the token ids of column ``text`` as an array in column ``name``.

    Null and empty texts have no tokens, repeated rows get the same ones, special tokens written in
    a text count as such, and an existing column ``name`` is replaced.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merges = kept_in_worker(("merge list", tokenizer_path), lambda: MergeList.from_file(tokenizer_path))
        for texts in batches:
            ids = encode_texts(merges, (t.as_py() for t in texts))
            ends = np.cumsum([0, *map(len, ids)]) // ID_BYTES
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), ID_CODE)))

    return rows.withColumn(name, encode(text))


def decode_column(rows: DataFrame, tokenizer_path: str, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """``rows`` with the text of the token ids in column ``ids`` as column ``name``; null ids give an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merges = kept_in_worker(("merge list", tokenizer_path), lambda: MergeList.from_file(tokenizer_path))
        for rows_ids in batches:
            yield pa.array([decode_ids(merges, np.array(own.as_py() or [], np.int64)) for own in rows_ids], pa.string())

    return rows.withColumn(name, decode(ids))

"""Pack tokenised documents into training sequences of several context sizes without padding.

Every document is routed by its length: full windows of the largest context are sequences of
their own, and what remains goes to the smallest power-of-two context that holds it. Each
sequence starts from the longest waiting piece, and its gap is filled with the longest shorter
pieces that fit; a piece is cut only where none fits. Sequences therefore end exactly at their
context size. Those of one context size are dealt to step groups of nearly equal token counts.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from coldtrace.llm.worker_state import kept_in_worker

END_OF_DOCUMENT = 1
ID_BYTES = 4
#: Pieces wait in a pool until it holds this many tokens, which bounds a task's memory.
POOL_TOKENS = 1 << 20
MAX_CACHED_WORDS = 1 << 19
ENCODED_TEXTS = 200

PIECE_SCHEMA = (
    "doc_id long, start long, length long, token_ids binary, doc_tokens long, "
    "sequence_id long, offset long, context_size int, step_group long"
)
_ARROW = pa.schema(
    [
        ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary()),
        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
        ("context_size", pa.int32()), ("step_group", pa.int64()),
    ]
)


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word once.

    Correct for tokenizers that never join characters across white space.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text, with the end-of-document id last."""
        split = [(text or "").encode().split() for text in texts]
        known = self.known
        if len(known) > MAX_CACHED_WORDS:
            known.clear()
        fresh = [w for w in dict.fromkeys(chain.from_iterable(split)) if w not in known]
        for lo in range(0, len(fresh), 10_000):
            part = fresh[lo : lo + 10_000]
            found = self.tokenizer.encode([w.decode() for w in part], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            cuts = (np.searchsorted(np.array(found.word_ids), np.arange(len(part) + 1)) * ID_BYTES).tolist()
            known.update(zip(part, (ids[a:b] for a, b in zip(cuts, cuts[1:]))))
        end = END_OF_DOCUMENT.to_bytes(ID_BYTES, "little")
        return [b"".join(map(known.__getitem__, words)) + end for words in split]


def fill_sequence(pool: list[tuple[int, int, int]], size: int) -> list[tuple[int, int, int]]:
    """Take pieces of exactly ``size`` tokens together from ``pool``, which holds at least that.

    Pieces are (length, document, start), kept sorted.
    """
    taken, gap = [], size
    while gap:
        fits = bisect_right(pool, (gap, float("inf"))) - 1
        length, doc, start = pool.pop(max(fits, 0))
        if length > gap:
            insort(pool, (length - gap, doc, start + gap))
            length = gap
        taken.append((length, doc, start))
        gap -= length
    return taken


def fill_pool(pool: list[tuple[int, int, int]], context: int, last: bool) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences from ``pool``; unless ``last``, what can't fill a whole context stays."""
    waiting = sum(p[0] for p in pool)
    while waiting >= (1 if last else context):
        size = min(1 << (pool[-1][0] - 1).bit_length(), context)
        if size > waiting:
            size = 1 << (waiting.bit_length() - 1)
        yield fill_sequence(pool, size)
        waiting -= size


def encoded(encoder: WordEncoder, batch: pa.RecordBatch) -> Iterator[tuple[int | None, bytes]]:
    """doc_id and token ids of every row, some hundred texts at a time."""
    for lo in range(0, batch.num_rows, ENCODED_TEXTS):
        ids, texts = (c.to_pylist() for c in batch.slice(lo, ENCODED_TEXTS).columns)
        yield from zip(ids, encoder.encode(texts))


def pack_documents(
    docs: DataFrame, tokenizer_path: str, context: int = 2048, step_tokens: int = 1 << 17
) -> DataFrame:
    """One row per piece of a document, with its token ids and its place in a sequence.

    ``context`` is the largest sequence length, a power of two. Each task packs its own
    documents in a bounded pool, so nothing is shuffled and sequences need no padding. A null
    text counts as empty: one end-of-document token. Repeated rows are packed once each, and
    rows without a doc_id keep a null one. Columns besides doc_id and text are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(("word encoder", tokenizer_path), lambda: WordEncoder(tokenizer_path))
        task = TaskContext.get().partitionId() << 40
        held: dict[int, tuple[int | None, bytes]] = {}
        pool: list[tuple[int, int, int]] = []
        made = groups = seen = waiting = 0

        def rows(sequences: list[list[tuple[int, int, int]]]) -> pa.RecordBatch:
            nonlocal made, groups
            out: list[tuple] = []
            by_size = defaultdict(list)
            for s in sequences:
                by_size[sum(p[0] for p in s)].append(s)
            for size, own in by_size.items():
                n_groups = -(-size * len(own) // step_tokens)
                for i, s in enumerate(own):
                    offset = 0
                    for length, doc, start in s:
                        doc_id, ids = held[doc]
                        cut = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                        out.append((doc_id, start, length, cut, len(ids) // ID_BYTES, task + made, offset, size,
                                    task + groups + i % n_groups))
                        offset += length
                    made += 1
                groups += n_groups
            columns = list(zip(*out)) or [[]] * len(_ARROW)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)

        full: list[list[tuple[int, int, int]]] = []
        for batch in batches:
            for doc_id, ids in encoded(encoder, batch):
                n = len(ids) // ID_BYTES
                held[seen] = (doc_id, ids)
                whole = n - n % context
                full += [[(context, seen, at)] for at in range(0, whole, context)]
                if n > whole:
                    insort(pool, (n - whole, seen, whole))
                seen += 1
                waiting += n
                if waiting >= POOL_TOKENS:
                    yield rows(full + list(fill_pool(pool, context, last=False)))
                    full, waiting = [], sum(p[0] for p in pool)
                    held = {doc: held[doc] for _, doc, _ in pool}
        yield rows(full + list(fill_pool(pool, context, last=True)))

    return docs.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

"""Find benchmark passages in documents, paraphrases with some words changed included.

Benchmark texts are cut into overlapping passages, weighted by TF-IDF with document counts from the whole
corpus, and reduced to a latent space by a randomised SVD whose matrix products run as Spark
aggregations. Overlapping windows of every document are projected into that space; windows
close to a passage by cosine, or that hold enough of its vector, are candidates. A candidate is a leak if the longest common
subsequence of words covers enough of the passage. Of the passage that ends a benchmark text, the
end, where an answer stands, must be there too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.session import write_once

WORD = re.compile(r"\w+")
#: Passages and windows have at most this many words; windows start at every half of it.
PASSAGE_WORDS = 50
#: Passages searched at once; bounds the latent model that tasks receive.
BLOCK_PASSAGES = 2000
ANSWER_WORDS = 5
#: A passage's words count if they lie within this many times its length.
SPREAD = 1.25
#: Shorter benchmark texts, such as a lone answer, also occur by chance and are no evidence of a leak.
LEAST_WORDS = 8


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def benchmark_passages(benchmark: DataFrame) -> DataFrame:
    """(passage, item_id, words, last): every benchmark text in passages of nearly equal length.

    Each passage overlaps the next by half, so that an excerpt across a cut holds a passage too.
    ``last`` marks the passage that ends its text. Texts under ``LEAST_WORDS`` words have none.
    """

    @F.pandas_udf("array<struct<words:array<string>,last:boolean>>")
    def cut(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            words = words_of(text)
            n = -(-len(words) // PASSAGE_WORDS) if len(words) >= LEAST_WORDS else 0
            parts = np.array_split(np.array(words, dtype=object), n) if n else []
            halves = [list(half) for part in parts for half in np.array_split(part, 2)]
            ends = range(1, len(halves))
            out.append([{"words": halves[i - 1] + halves[i], "last": i == ends[-1]} for i in ends])
        return pd.Series(out)

    cuts = benchmark.select("item_id", F.inline(cut("text"))).distinct()
    numbered = write_once(cuts.orderBy("item_id", "words", "last").withColumn("at", F.monotonically_increasing_id()), "passages")
    return numbered.select(F.col("at").alias("passage"), "item_id", "words", "last")


def document_counts(docs: DataFrame, terms: frozenset[str]) -> tuple[int, dict[str, int]]:
    """Number of documents, and in how many of them each of ``terms`` occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        n = 0
        for batch in batches:
            n += len(batch)
            for text in batch["text"]:
                found.update(terms.intersection(words_of(text)))
        yield pd.DataFrame({"term": [None, *found], "n": [n, *found.values()]})

    totals = docs.select("text").mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    by_term = {r.term: r.n for r in totals.collect()}
    return by_term.pop(None, 0), by_term


def latent_terms(passages: DataFrame, idf: dict[str, float], rank: int, seed: int = 7) -> dict[str, np.ndarray]:
    """IDF-weighted latent vector of every term, from a one-pass randomised SVD.

    With A the passages' TF-IDF rows and R a random matrix, tasks add up their part of A'AR.
    The singular vectors of A follow from that product alone (the Nystrom method).
    """
    terms = sorted(idf)
    index = {t: i for i, t in enumerate(terms)}
    width = min(rank + 16, len(terms))
    weight = np.array([idf[t] for t in terms])

    def test_matrix() -> np.ndarray:
        return np.random.default_rng(seed).standard_normal((len(terms), width))

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        random = test_matrix()
        for batch in batches:
            total = np.zeros_like(random)
            for words in batch["words"]:
                own = np.array([index[w] for w in words if w in index], dtype=np.int64)
                at, times = np.unique(own, return_counts=True)
                row = times * weight[at]
                row = row / max(np.linalg.norm(row), 1e-12)
                total[at] += np.outer(row, row @ random[at])
            used = np.flatnonzero(total.any(axis=1))
            yield pd.DataFrame({"term": used, "row": list(total[used])})

    parts = passages.select("words").mapInPandas(products, "term int, row array<double>")
    # One row per term reaches the driver, as Arrow columns.
    sums = parts.groupBy("term").agg(*[F.sum(F.col("row")[i]).alias(f"c{i}") for i in range(width)]).toArrow()
    product = np.zeros((len(terms), width))
    product[sums["term"].to_numpy()] = np.column_stack([sums[f"c{i}"].to_numpy() for i in range(width)])
    random = test_matrix()
    shift = 1e-9 * np.linalg.norm(product) + 1e-12
    product += shift * random
    core = random.T @ product
    values, turns = np.linalg.eigh((core + core.T) / 2)
    good = values > 1e-12 * values.max()
    vectors, _, _ = np.linalg.svd(product @ (turns[:, good] / np.sqrt(values[good])), full_matrices=False)
    latent = (vectors[:, :rank] * weight[:, None]).astype(np.float32)
    return dict(zip(terms, latent))


def common_subsequence(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence of two word lists, in bit-parallel steps."""
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(a)) - 1
    row = every
    for word in b:
        match = row & places.get(word, 0)
        row = (row + match | row - match) & every
    return len(a) - row.bit_count()


def closest_share(wanted: list[str], region: list[str], least: float, ends: set[str]) -> float:
    """Largest share of ``wanted`` found in order within a stretch of ``region`` little longer than it, or 0.

    The stretch must also hold half of ``ends``. A longer region holds common words in any order.
    """
    if common_subsequence(wanted, region) < least * len(wanted):
        return 0.0
    size, best = int(SPREAD * len(wanted)), 0
    for start in range(max(1, len(region) - size + 1)):
        stretch = region[start : start + size]
        if 2 * len(ends.intersection(stretch)) >= len(ends):
            best = max(best, common_subsequence(wanted, stretch))
    return best / len(wanted) if best >= least * len(wanted) else 0.0


class RarePlaces:
    """Tells which passages can be near a place of a text, from their rarest words alone.

    A text that holds ``least_share`` of a passage lacks less than the rest of its words, so one
    of slightly more than that many rarest words must be there. Passages with too few known
    words can be anywhere.
    """

    def __init__(self, passages: list[list[str]], idf: dict[str, float], index: dict[str, int], least_share: float):
        pairs = set()
        self.anywhere = np.zeros(len(passages), bool)
        for passage, words in enumerate(passages):
            n = int((1 - least_share) * len(words) + 1e-9) + 1
            rarest = sorted((w for w in words if w in index), key=lambda w: -idf[w])[:n]
            self.anywhere[passage] = len(rarest) < n
            pairs.update((index[w], passage) for w in rarest)
        terms, self.passages = np.array(sorted(pairs), np.int64).reshape(-1, 2).T
        self.first = np.searchsorted(terms, np.arange(len(index) + 1))

    def keys(self, terms: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Sorted keys of the passages and steps where one of their rarest words stands."""
        times = self.first[terms + 1] - self.first[terms]
        at = np.repeat(self.first[terms] - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.sort((self.passages[at] << 32) + np.repeat(steps, times))

    def possible(self, keys: np.ndarray, passages: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """True where a passage has one of its rarest words in steps ``low`` to ``high``."""
        base = passages << 32
        return self.anywhere[passages] | (np.searchsorted(keys, base + low) < np.searchsorted(keys, base + high + 1))


def block_leaks(
    docs: DataFrame,
    passages: pd.DataFrame,
    latent: dict[str, np.ndarray],
    idf: dict[str, float],
    least_cosine: float,
    least_share: float,
) -> DataFrame:
    """Leaks of one block of passages in ``docs`` (key, text); see ``benchmark_leaks``."""
    items = [(int(i), list(w), last) for i, w, last in zip(passages["item_id"], passages["words"], passages["last"].tolist())]
    rank = len(next(iter(latent.values())))
    zero = np.zeros(rank, np.float32)
    targets = np.array([sum((latent[w] for w in own if w in latent), zero) for _, own, _ in items], np.float32)
    sizes = np.maximum(np.linalg.norm(targets, axis=1), 1e-9)
    targets /= sizes[:, None]
    step = PASSAGE_WORDS // 2
    index = {t: i for i, t in enumerate(latent)}
    vectors = np.array(list(latent.values()))
    rare = RarePlaces([own for _, own, _ in items], idf, index, least_share)

    def leaks_of(words: list[str]) -> Iterator[tuple[int, int, float]]:
        rows = np.fromiter(map(index.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero(rows >= 0)
        if not len(at):
            return
        known = rows[at]
        steps, first = np.unique(at // step, return_index=True)
        keys = rare.keys(known, at // step)
        for lo in range(0, len(steps), 4096):
            chunk = slice(lo, min(lo + 4097, len(steps)))
            ends = np.append(first, len(at))
            inside = slice(first[lo], ends[chunk.stop])
            sums = np.add.reduceat(vectors[known[inside]], first[chunk] - first[lo], axis=0)
            windows = sums.copy()
            follows = np.flatnonzero(np.diff(steps[chunk]) == 1)
            windows[follows] += sums[follows + 1]
            windows = np.concatenate([windows, sums])
            starts = np.concatenate([steps[chunk], steps[chunk]]) * step
            # Rare words beside a passage of common ones outweigh it: a larger window need only hold its share.
            least = np.minimum(np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-9), sizes)
            near, item_of = np.nonzero(windows @ targets.T >= least_cosine * least)
            place = starts[near] // step
            possible = rare.possible(keys, item_of, place - 2, place + 3)
            last, first_word, around = -1, 0, set()
            for window, item in zip(near[possible].tolist(), item_of[possible].tolist()):
                if window != last:
                    last, first_word = window, int(starts[window])
                    around = set(words[max(0, first_word - PASSAGE_WORDS) : first_word + 2 * PASSAGE_WORDS])
                item_id, wanted, last_of_text = items[item]
                if sum(map(around.__contains__, wanted)) < least_share * len(wanted):
                    continue
                start = max(0, first_word - len(wanted))
                region = words[start : first_word + PASSAGE_WORDS + len(wanted)]
                share = closest_share(wanted, region, least_share, set(wanted[-ANSWER_WORDS:]) if last_of_text else set())
                if share:
                    yield item_id, start, share

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, text in zip(batch["key"], batch["text"]):
                best: dict[int, tuple[float, int]] = {}
                for item, start, share in leaks_of(words_of(text)):
                    best[item] = max(best.get(item, (0.0, 0)), (share, -start))
                found += [(key, item, -start, share) for item, (share, start) in best.items()]
            yield pd.DataFrame(found, columns=["key", "item_id", "near_word", "share"])

    return docs.mapInPandas(search, "key string, item_id long, near_word long, share double")


def leaks_by_key(
    docs: DataFrame, benchmark: DataFrame, rank: int = 128, least_cosine: float = 0.5, least_share: float = 0.8
) -> DataFrame:
    """(key, item_id, near_word, share) for every row of ``docs`` (key, text) that holds a benchmark passage.

    All passages share one latent space, which grows with the benchmark's vocabulary, not with the corpus.
    They are compared in blocks of bounded size, each against every whole text.
    """
    passages = benchmark_passages(benchmark.filter("item_id is not null"))
    n_passages = passages.count()
    if not n_passages:
        return docs.limit(0).selectExpr("key", "0L as item_id", "0L as near_word", "0D as share")
    terms = frozenset(passages.select(F.explode("words").alias("term")).distinct().toArrow()["term"].to_pylist())
    n_docs, counts = document_counts(docs, terms)
    idf = {t: float(np.log((n_docs + 1) / (counts.get(t, 0) + 1)) + 0.1) for t in terms}
    latent = latent_terms(passages, idf, rank)
    blocks = []
    for lo in range(0, n_passages, BLOCK_PASSAGES):
        own = passages.orderBy("passage").offset(lo).limit(BLOCK_PASSAGES).toPandas()
        used = sorted({w for words in own["words"] for w in words})
        own_latent, own_idf = {w: latent[w] for w in used}, {w: idf[w] for w in used}
        blocks.append(block_leaks(docs, own, own_latent, own_idf, least_cosine, least_share))
    return reduce(DataFrame.unionByName, blocks)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, **limits: float) -> DataFrame:
    """(doc_id, item_id, near_word, share) for every document that holds a benchmark passage.

    ``share`` is the part of the passage's words found in order, ``near_word`` a word position
    shortly before it. Null and empty texts leak nothing, repeated rows give repeated leaks, rows
    without an id give leaks without one, and an empty benchmark or corpus gives an empty result. Benchmark
    texts under ``LEAST_WORDS`` words are not searched for; join them with their question first.
    """
    keyed = docs.select(F.col("doc_id").cast("string").alias("key"), "text")
    found = leaks_by_key(keyed, benchmark, **limits)
    return found.select(F.col("key").cast("long").alias("doc_id"), "item_id", "near_word", "share")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark passage, whether or not they have an id."""
    digest = F.sha2("text", 256)
    leaks = leaks_by_key(docs.select(digest.alias("key"), "text"), benchmark).select("key").distinct()
    return docs.join(leaks, digest == leaks["key"], "left_anti")

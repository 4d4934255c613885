"""The streaming tokenizer against plain merging and against the tokenizers library. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coldtrace.llm import streaming_bpe
from coldtrace.llm.packing import tokenizer_file

PARTS = [
    "a" * 900, " " * 900, "\n" * 700, "7" * 800, "-" * 900, "é" * 600, "'ll", "'l", "'", " x", "<|endoftext|>", "<|endof",
    "!<|", "word ", "  ", "\n\n", "日本", "　", "naïve café", "é", "\U0001f600",
]


def texts(n: int) -> list[str]:
    r = random.Random(4)
    return ["".join(r.choice(PARTS) for _ in range(r.randrange(1, 9))) for _ in range(n)]


def fed_in_pieces(merges: streaming_bpe.MergeList, text: str, sizes: list[int], r: random.Random) -> list[int]:
    encoder, ids, at = streaming_bpe.Encoder(merges), b"", 0
    while at < len(text):
        size = r.choice(sizes)
        ids += encoder.feed(text[at : at + size])
        at += size
        assert len(encoder.held) <= streaming_bpe.LONG_WORD + size + merges.margin
        assert len(encoder.run_bytes) <= merges.block
    return np.frombuffer(ids + encoder.feed("", last=True), streaming_bpe.ID_CODE).tolist()


def test_pieces_of_any_size_give_the_library_tokens():
    path, r = tokenizer_file("byte_bpe_50k.json"), random.Random(1)
    merges, library = streaming_bpe.MergeList.from_file(path), Tokenizer.from_file(path)
    for text in texts(60):
        ids = library.encode(text, add_special_tokens=False).ids
        assert fed_in_pieces(merges, text, [1, 3, 50, 700], r) == ids
        assert streaming_bpe.decode_ids(merges, np.array(ids)) == text


def test_lookahead_is_enough_for_any_merge_list():
    """Random merge lists over three letters; every prefix must agree with the whole word."""
    letters, r = streaming_bpe.letters_of_bytes(), random.Random(2)
    for _ in range(60):
        tokens, merges = list("abc"), []
        for _ in range(25):
            first, second = r.choice(tokens), r.choice(tokens)
            if first + second not in tokens:
                tokens.append(first + second)
                merges.append((first, second))
        vocab = {t: i for i, t in enumerate(dict.fromkeys([*letters, *tokens]))}
        model = streaming_bpe.MergeList(vocab, merges)
        for _ in range(20):
            word = "".join(r.choice("abc") for _ in range(60)).encode()
            whole = model.merge(word)
            assert np.frombuffer(model.merge_words([b"b", word, b"ca"])[1], streaming_bpe.ID_CODE).tolist() == whole
            for cut in range(60):
                ids, end = model.stable(word[:cut])
                assert ids == whole[: len(ids)] and end == sum(len(model.bytes[i]) for i in ids)


def test_columns_of_odd_rows(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = [(1, None, "x"), (2, "", "x"), (3, "one", "x"), (3, "one", "x"), (None, "word " * 40_000, "x")]
    rows += [(i + 10, t, None) for i, t in enumerate(texts(20))]
    table = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    for docs in (table, table.limit(0)):
        back = streaming_bpe.decode_column(streaming_bpe.encode_column(docs, path), path)
        for row in back.collect():
            assert row.decoded == (row.text or "")
            assert row.token_ids == library.encode(row.text or "", add_special_tokens=False).ids
    broken = spark.createDataFrame([([50256, 131, 99999999],), (None,)], "token_ids array<int>")
    assert [r.decoded for r in streaming_bpe.decode_column(broken, path).collect()] == ["<|endoftext|>�", ""]
    assert back.agg(F.count("*")).first()[0] == 0

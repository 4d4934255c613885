"""Find credentials in texts, source code and configuration files.

Fixed patterns find well-known forms. Beyond those, a lexer reads ``name = literal`` pairs in
the syntaxes of common languages and configuration files, follows names that are assigned to
other names, and scores each literal by the most telling name that it reaches.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "literal")

#: A type in a declaration, with its parameters and alternatives.
TYPE = r"""(?:\[\]|[&*])*+(?:'\w++[ ])?(?:mut[ ])?[A-Za-z_][\w.]*+(?:[<\[][^\n=;"]{0,200}[>\]])?[?!]?"""
TYPES = rf"{TYPE}(?:[ \t]*+\|[ \t]*+{TYPE})*"
#: A name, its type if one is declared, an assignment sign of some language, and a quoted or bare value.
#: A type follows a colon, or in Go a space: any type after ``var``, else one of text.
PAIR = re.compile(
    r"""(?<![\w.-])(?:(?P<var>var)[ \t]++)?(?P<name>[A-Za-z_][\w.-]*+)"""
    rf"""(?:(?:[ \t]*+:[ \t]*+{TYPES}|[ \t]++(?:string|\[\]byte|(?(var){TYPE}|(?!))))(?=[ \t]*+=(?![=>])))?"""
    r"""["'\]]{0,2}[ \t]*+(?::=|=>|=(?!=)|:(?!//))[ \t]*+"""
    r"""(?:"(?P<double>[^"\n]*+)"|'(?P<single>[^'\n]*+)'|(?P<bare>[^\s"',;(){}\[\]]++))""",
    re.ASCII,
)
NAME = re.compile(r"[A-Za-z_][\w.-]*", re.ASCII)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
#: How much a part of a target's name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9,
    "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "bearer": 0.9, "auth": 0.6, "key": 0.5,
    "private": 0.5, "access": 0.3, "signature": 0.4, "session": 0.4,
}
#: Parts of a name that say of a key that it is secret, unlike a sort key or a public key.
KEY_USES = frozenset(
    "api encryption decryption encrypt decrypt signing master account storage shared client ssh aes rsa hmac jwt cipher crypto".split()
)
LEAST_SCORE = 0.75
LEAST_LENGTH = 6


def name_score(name: str) -> float:
    """0 to 1: how likely a variable or setting of this name holds a secret."""
    parts = {p.lower() for p in NAME_PART.findall(name)}
    secret_key = 0.4 if "key" in parts and "public" not in parts and parts & KEY_USES else 0.0
    return min(1.0, secret_key + sum(SENSITIVE.get(p, 0.0) for p in parts))


def looks_random(value: str) -> bool:
    """True for values of mixed characters, as opposed to plain words and placeholders."""
    counts = Counter(value)
    bits = -sum(c / len(value) * math.log2(c / len(value)) for c in counts.values())
    return bits >= 2.5 and (any(c.isdigit() for c in value) or any(not c.isalnum() for c in value))


def assigned_literals(text: str) -> list[tuple[int, int, float]]:
    """(start, end, score) of literals whose own or later names are sensitive."""
    literals: dict[str, tuple[int, int]] = {}
    scores: dict[tuple[int, int], float] = {}
    for m in PAIR.finditer(text):
        name, group = m["name"], m.lastgroup
        value = m[group]
        if group == "bare" and value in literals:
            span = literals[value]
        elif group == "bare" and NAME.fullmatch(value) and not any(c.isdigit() for c in value):
            continue
        else:
            span = m.span(group)
        literals[name] = span
        scores[span] = max(scores.get(span, 0.0), name_score(name))
    return [
        (start, end, score)
        for (start, end), score in scores.items()
        if score >= LEAST_SCORE and end - start >= LEAST_LENGTH and looks_random(text[start:end])
    ]


def secret_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of every finding, by start, then kind; ends are exclusive."""
    if not text:
        return []
    found = [("hex", *m.span(), 0.5) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", *m.span(), 1.0) for m in ACCESS.finditer(text)]
    if ":" in text or "=" in text:
        found += [("assign", *m.span(), 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_LENGTH]
        found += [("literal", *span) for span in assigned_literals(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of every row: spans are structs of kind, start, end and score.

    Positions count code points of the whole text. Null and empty texts have no spans, repeated
    rows give repeated results, and columns besides doc_id and text are ignored.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,score:double>>")
    def spans(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "score")
        return pd.Series([[dict(zip(names, s)) for s in secret_spans(t)] for t in texts])

    return docs.select("doc_id", spans("text").alias("spans"))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

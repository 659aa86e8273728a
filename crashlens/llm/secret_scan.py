"""Finds credentials in texts: by their known forms, and by how badly a tokenizer compresses them.

A byte-pair vocabulary has pieces for what people write. Words and identifiers take three or more
characters for each token; random keys take one or two. A long run of key characters with a low ratio
is therefore reported, unless it is a digest, a UUID, a number or letters in one case (a long word).
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import read_table
from crashlens.llm.vocabulary import RANKS_FILE, encoding

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGNED_WORDS = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Lengths in hex digits of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
HARMLESS = re.compile(r"[0-9_=/+-]+|[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
#: Letters in one case may be long words, so they have to be a tenth harder to put into tokens.
ONE_CASE = re.compile(r"[A-Za-z]?[a-z=/_+-]+|[A-Z=/_+-]+")
ALL_HEX = re.compile(r"[0-9a-f]+|[0-9A-F]+")


def find_spans(text: str, ranks_file: str, most_per_token: float) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret in a text, in code points, sorted."""
    spans = []
    if any(word in text.lower() for word in ASSIGNED_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    runs = list(RUN.finditer(text))
    if runs:  # a hex string of 32 digits lies in such a run
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted((start, end) for start, _, end in spans)
    at = 0
    for m in runs:
        # What a run holds outside the spans of known form.
        parts, start = [], m.start()
        while at < len(known) and known[at][1] <= m.start():
            at += 1
        for a, b in known[at:]:
            if a >= m.end():
                break
            parts.append((start, a))
            start = max(start, b)
        spans += [(a, 3, b) for a, b in [*parts, (start, m.end())] if b - a >= 20 and _is_random(text[a:b], ranks_file, most_per_token)]
    return sorted(spans)


def _is_random(run: str, ranks_file: str, most_per_token: float) -> bool:
    """Whether a run of key characters takes many tokens for its length, and is no digest or identifier."""
    if HARMLESS.fullmatch(run) or len(run) in DIGEST_LENGTHS and ALL_HEX.fullmatch(run):
        return False
    most = most_per_token * (0.9 if ONE_CASE.fullmatch(run) else 1)
    return len(run) <= most * len(encoding(ranks_file).encode_ordinary(run))


def secret_spans(text: Column, ranks_file: str | None = None, most_per_token: float = 2.0) -> Column:
    """Array of (kind, start, end) of the secrets in a text column, by start and then kind.

    Offsets count code points, the end is exclusive. Kinds: `assign` (a value of 8 or more characters
    given to a password-like name), `access` (cloud access key ids), `hex` (32 or more hex digits) and
    `random` (a run of 20 or more key characters, apart from the spans above, with at most
    `most_per_token` characters for each token). `ranks_file` is a tiktoken vocabulary that every
    executor can read; it defaults to the 50k one in the folder TOKENIZER_DIR names there. A NULL or
    empty text has no spans, and repeated rows have the same. Texts are read whole.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ranks = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
        for texts in batches:
            found = (find_spans(x or "", ranks, most_per_token) for x in texts)
            yield pd.Series([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in x] for x in found], dtype=object)

    return spans(text)


def mask_secrets(text: Column, ranks_file: str | None = None, most_per_token: float = 2.0, mask: str = "[SECRET]") -> Column:
    """A text column with every secret replaced by `mask`; overlapping spans become one. NULL stays NULL."""

    @F.pandas_udf("string")
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ranks = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
        for texts in batches:
            yield pd.Series([x if x is None else _replaced(x, find_spans(x, ranks, most_per_token), mask) for x in texts], dtype=object)

    return masked(text)


def _replaced(text: str, spans: list[tuple[int, int, int]], mask: str) -> str:
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def span_summary(docs: DataFrame, spans: str = "spans") -> DataFrame:
    """`doc_id` with counts of each kind, a digest of the spans of known form, and all spans as text."""

    def listed(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")

    known = F.filter(spans, lambda x: x["kind"] != "random")
    return docs.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(F.array_join(F.transform(known, listed), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.transform(spans, listed), ",").alias("spans"),
        count("random").alias("n_random"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials, to be masked or removed before a model can learn them."""
    docs = read_table(spark, folder, "documents")
    return span_summary(docs.select("doc_id", secret_spans(docs["text"]).alias("spans")))

"""Secret spans against plain regular expressions and keys made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import string

from pyspark.sql import functions as F

from crashlens.llm.secret_scan import document_secrets, mask_secrets, secret_spans, span_summary
from tests.conftest import data_dir

RULES = {
    "assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 8),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
}


def plain_spans(text):
    found = []
    for order, (kind, (pattern, least)) in enumerate(RULES.items()):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[1]) >= least]
    return [x[2] for x in sorted(found)]


def rows(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")


def spans_of(spark, texts):
    docs = rows(spark, texts)
    return {r.doc_id: r for r in span_summary(docs.select("doc_id", secret_spans(docs["text"]).alias("spans"))).collect()}


def test_known_forms_match_plain_patterns(spark):
    folder = data_dir("sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = document_secrets(spark, folder).collect()
    assert len(found) == len(texts)
    for r in found:
        spans = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [x for x in r.spans.split(",") if x and not x.startswith("random")] == spans


def test_made_up_keys(spark):
    """Random strings are found; words, identifiers, digests, UUIDs and numbers are not. All keys are made up."""
    rng = random.Random(3)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 60))) for _ in range(200)]
    clean = [
        "getUserAccountSettingsForTenant2", "AbstractSingletonProxyFactoryBean", "user_account_settings_version_2", "-" * 40,
        "3f2504e0-4f89-11d3-9a0c-0305e82c3301", "9233A8ECF7C5B09FE5949719B6B82BC439E9329B", "12345678901234567890123", "EINLICHKEITVERKEITACHUNG",
        "https://www.example.com/index/of/all/pages/2024", None, "", "Token: short", "secret",
    ]
    found = spans_of(spark, [f"é see {k}, ok" for k in keys] + clean)
    for i, key in enumerate(keys):
        assert found[i].spans == f"random:6:{6 + len(key)}"
    for i in range(len(clean)):
        assert found[len(keys) + i].spans == "", clean[i]


def test_edges(spark):
    """A failed match still uses up its characters, letters beyond ASCII don't fold, spans may overlap across kinds."""
    texts = [
        "token: secret:abcdefgh12", "ſecret=abcdefgh12", "API_KEY = 'abcdefgh'", "token=" + "0a" * 16, "AKIA" + "A1" * 6, "AKIA" + "A1" * 5,
        "x" * 100_000 + " passwd=abcdefgh", "token=abcdefgh token=abcdefgh",
    ]
    found = spans_of(spark, texts)
    for i, text in enumerate(texts):
        assert [x for x in found[i].spans.split(",") if x and not x.startswith("random")] == plain_spans(text), text[:40]
    masked = rows(spark, [*texts, None]).select("doc_id", mask_secrets(F.col("text")).alias("text")).collect()
    assert {r.doc_id: r.text for r in masked if r.doc_id in (2, 3, 7, 8)} == {2: "[SECRET]'", 3: "[SECRET]", 7: "[SECRET] [SECRET]", 8: None}


def test_no_rows(spark):
    docs = rows(spark, []).limit(0)
    assert docs.select(secret_spans(docs["text"])).collect() == []


def test_keys_in_one_case_and_beside_known_ones(spark):
    """Keys of small letters, and one written behind its key id. All keys are made up."""
    lower, behind = "qzkvjwxhtgpbfdqmxzrkvwjq", "Zk3vQ9xW7hTg5pBf2dQm8xZr4kVwJ1qLs6Yc"
    found = spans_of(spark, [f"use {lower} here", f"AKIA{'Q7' * 8}/{behind} end", "unterscheidungsmerkmale internationalization"])
    assert found[0].spans == f"random:4:{4 + len(lower)}"
    assert found[1].spans == f"access:0:20,random:20:{21 + len(behind)}"
    assert found[2].spans == ""

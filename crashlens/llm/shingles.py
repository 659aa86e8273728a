"""Five-word shingles of many texts at once, as hashed numbers."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

from crashlens.llm.chunks import distinct_chunks, text_bytes

AROUND_WORDS = string.punctuation + string.whitespace
#: White space as `str.split` has it: characters of one byte, and the bytes of longer ones as a number.
SPACES = [c for c in map(chr, range(0x3001)) if c.isspace()]
SHORT = np.isin(np.arange(256), [ord(c) for c in SPACES if c < "\x80"])
LONG = np.array([int.from_bytes(c.encode()) for c in SPACES if c >= "\x80"])
LEADS = np.isin(np.arange(256), [c.encode()[0] for c in SPACES if c >= "\x80"])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; different ones stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_starts(data: np.ndarray) -> np.ndarray:
    marks = SHORT[data]
    at = np.flatnonzero(LEADS[data])
    code = np.zeros(len(at), np.int64)
    for k in range(3):
        code = np.where((k < 2) | (data[at] >= 0xE0), code << 8 | data[np.minimum(at + k, len(data) - 1)], code)
    marks[at[np.isin(code, LONG)]] = True
    return marks


def _word_hash(chunk: str) -> int:
    word = " ".join(chunk.lower().split()).strip(AROUND_WORDS)
    return xxhash.xxh64_intdigest(word) | 1 if word else 0


def shingle_counts(
    texts: pa.Array,
    length: int = 5,
    starts_word: Callable[[np.ndarray], np.ndarray] = _word_starts,
    word_hash: Callable[[str], int] = _word_hash,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: the text's number, the shingle's hash and how often it occurs, in text order.

    Words are parted by white space; case and punctuation around them don't count. A text of fewer words, but not
    none, is one shingle. Other rules for words: `starts_word` marks the bytes before which text is cut, and `word_hash`
    names what it gets, 0 for no word.
    """
    chunks, codes, cuts = distinct_chunks(*text_bytes(texts), starts_word)
    words = np.fromiter(map(word_hash, chunks.to_pylist()), np.uint64, len(chunks))[codes]
    kept = words > 0
    cuts = np.concatenate(([0], np.cumsum(kept)))[cuts]
    words = np.append(words[kept], np.zeros(length, np.uint64))
    sizes = np.diff(cuts)
    text = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(text))
    ends = cuts[1:][text]
    first = (at + length <= ends) | (at == cuts[:-1][text])
    at, text, ends = at[first], text[first], ends[first]
    value = np.zeros(len(at), np.uint64)
    for k in range(length):
        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + np.where(at + k < ends, words[at + k], np.uint64(0)))
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    starts = np.flatnonzero(new)
    return text[starts], value[starts], np.diff(np.append(starts, len(text)))

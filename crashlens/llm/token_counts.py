"""Token counts of whole texts from a finite-state transducer compiled from a SentencePiece BPE vocabulary.

Byte-pair encoding of a text is the one sequence of pieces in which every two neighbours stay apart
when their concatenation is encoded alone. So the last piece of every prefix is enough to extend an
encoding by a character, and only prefixes that a vocabulary piece can still reach back to matter.
`CountingTransducer` turns this into a deterministic machine: a state holds those prefixes, and a
transition on a character carries the number of tokens by which the count changes. States are made
when a text first reaches them.

Text is cut into chunks between characters that no piece has side by side, as at the end of a word or before a comma.
Nothing merges across such a cut, so every chunk takes the machine from its start state to a state that behaves like
it. Its state map is then one number, its token count. Maps of all chunks of a batch are composed by a prefix sum.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crashlens.llm.chunks import distinct_chunks, slices, text_bytes
from crashlens.llm.tables import read_table

SPACE = "▁"  # stands for a blank inside pieces
MODEL_FILE = "piece_bpe_32k.model"
#: States and remembered chunks a worker keeps, and the longest of these; beyond that it starts afresh, with equal results.
MOST_STATES = 150_000
MOST_CHUNKS, LONGEST_CHUNK = 300_000, 64


class CountingTransducer:
    """Counts the tokens a SentencePiece BPE model gives a text, a character at a time."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        ids = [i for i in range(model.get_piece_size()) if not any(f(i) for f in special)]
        self.rank = {model.id_to_piece(i): -model.get_score(i) for i in ids}
        self.right: dict[str, list[tuple[str, float]]] = {}
        self.left: dict[str, list[tuple[str, float]]] = {}
        for piece in sorted(self.rank, key=len):
            self._add(piece)
        self.prefixes = {piece[:n] for piece in self.right for n in range(1, len(piece) + 1)}
        self.joined = np.zeros((256, 256), bool)
        for piece in self.rank:
            data = np.frombuffer(piece.replace(SPACE, " ").encode(), np.uint8)
            self.joined[data[:-1], data[1:]] = True
        self.alike = self._alike()
        self.apart: dict[tuple[str, str], bool] = {}
        self.known: dict[str, int] = {}
        self._reset()

    def _alike(self) -> dict[str, str]:
        """For each piece one that merges with what follows in just the same cases, "" if nothing does.

        A symbol at a piece's end can take part in those merges that rank before the one that made it vanish.
        """
        merges: dict[str, list[float]] = {}
        seconds = set()
        for piece, rank in self.rank.items():
            for n in range(1, len(piece)):
                if piece[:n] in self.right and piece[n:] in self.left:
                    merges.setdefault(piece[:n], []).append(rank)
                    seconds.add(piece[n:])
        for ranks in merges.values():
            ranks.sort()
        first: dict[tuple[tuple[str, int], ...], str] = {(): ""}
        open_merges = {p: tuple((a, n) for a, until in ends if (n := bisect_left(merges.get(a, []), until))) for p, ends in self.right.items()}
        # Symbols that merge with nothing need no look later.
        self.right = {p: [(a, until) for a, until in ends if bisect_left(merges.get(a, []), until)] for p, ends in self.right.items()}
        self.left = {p: [(b, until) for b, until in ends if b in seconds] for p, ends in self.left.items()}
        return {piece: first.setdefault(key, piece) for piece, key in open_merges.items()}

    def starts_chunk(self, data: np.ndarray) -> np.ndarray:
        """The bytes that begin a character and that no piece has after the byte before them."""
        marks = np.ones(len(data), bool)
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        marks[1:] = ~self.joined.reshape(-1)[pairs] & (data[1:] & 0xC0 != 0x80)
        return marks

    def _reset(self) -> None:
        start = (("", "", 0),)
        self.states: list[tuple[tuple[str, str, int], ...]] = [start]
        self.numbers = {start: 0}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]

    def _add(self, piece: str) -> None:
        """Note the symbols that touch either end of a piece while it is merged, each with the rank of the
        merge that ends it. Pieces that merging never makes are left out."""
        parts, last = list(piece), (piece[0], piece[-1])
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            if (least := min(ranks)) == np.inf:
                return
            at = ranks.index(least)
            last = (parts[0], parts[-1]) if len(parts) == 2 else last
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        whole, own = [(piece, np.inf)], self.rank[piece]
        inner = len(piece) > 1
        self.left[piece] = whole + ([(x, min(r, own)) for x, r in self.left[last[0]]] if inner else [])
        self.right[piece] = whole + ([(x, min(r, own)) for x, r in self.right[last[1]]] if inner else [])

    def _stay_apart(self, first: str, second: str) -> bool:
        """Whether no merge joins the end of one piece to the start of the next. On equal ranks the left merge comes first."""
        key = (first, second)
        if key not in self.apart:
            if len(self.apart) > MOST_CHUNKS:
                self.apart.clear()
            self.apart[key] = not first or not any(
                (rank := self.rank.get(a + b)) is not None and rank < until_a and rank <= until_b
                for a, until_a in self.right[first]
                for b, until_b in self.left[second]
            )
        return self.apart[key]

    def _move(self, state: int, char: str) -> tuple[int, int]:
        """The next state and the change of the token count. A state lists, for every prefix that a piece may
        still start from, the text read since, a piece like the last one before it and the tokens counted since."""
        live = self.states[state]
        for since, before, tokens in live:
            piece = since + char
            if piece in self.right and self._stay_apart(before, piece):
                change, last = 1 - tokens, self.alike[piece]
                break
        else:  # not in the vocabulary: one token for each byte
            change, last = len(char.encode()), ""
        kept = [(s + char, before, n + change) for s, before, n in live if s + char in self.prefixes]
        after = (*kept, ("", last, 0))
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
            self.moves.append({})
        self.moves[state][char] = found = (self.numbers[after], change)
        return found

    def tokens(self, chunk: str) -> int:
        """Tokens of a chunk, remembered for the next time."""
        if (n := self.known.get(chunk)) is None:
            if len(self.known) > MOST_CHUNKS:
                self.known.clear()
            n = self.count(chunk.replace(" ", SPACE))
            if len(chunk) <= LONGEST_CHUNK:
                self.known[chunk] = n
        return n

    def count(self, chunk: str) -> int:
        if len(self.states) > MOST_STATES:
            self._reset()
        state = total = 0
        for char in chunk:
            state, change = self.moves[state].get(char) or self._move(state, char)
            total += change
        return total


@lru_cache(maxsize=1)
def compiled(model_file: str) -> CountingTransducer:
    """The machine of a model file, built once in each worker process."""
    return CountingTransducer(model_file)


def count_tokens(
    docs: DataFrame, model_file: str | None = None, limit: int = 4096, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of `docs`: its id, `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more tokens than `limit`).

    Tokens are those of the SentencePiece model without begin or end marks; special strings in a text
    are ordinary text. `model_file` must be readable on every executor and defaults to the 32k piece
    model in the folder that TOKENIZER_DIR names there. A NULL or empty text has 0 bytes and 0 tokens;
    repeated rows are counted each; other columns are ignored; no rows give no rows. Texts of any
    length are read whole, in one pass without a shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = compiled(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
        for batch in (part for whole in batches for part in slices(whole, "text")):
            data, offsets = text_bytes(batch.column("text"))
            sizes = np.diff(offsets)
            texts = pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            data, offsets = text_bytes(_escaped(texts))
            chunks, codes, cuts = distinct_chunks(data, offsets, machine.starts_chunk)
            counts = np.fromiter(map(machine.tokens, chunks.to_pylist()), np.int64, len(chunks))
            composed = np.concatenate(([0], np.cumsum(counts[codes])))
            tokens = composed[cuts[1:]] - composed[cuts[:-1]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)], ["id", "n_bytes", "n_tokens", "over_limit"]
            )

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    schema = T.StructType(
        [rows.schema["id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType())]
    )
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def _escaped(texts: pa.Array) -> pa.Array:
    """Texts as the model sees them: one more blank in front unless empty, and its own blank sign read as a blank."""
    texts = pc.replace_substring(texts, SPACE, " ")
    front = pc.if_else(pc.greater(pc.binary_length(texts), 0), pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string()))
    return pc.binary_join_element_wise(front, texts, pa.scalar("", pa.large_string()))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, to plan training budgets and find texts that exceed a context of 4096 tokens."""
    return count_tokens(read_table(spark, folder, "documents"))

"""Byte-pair encoding by a deterministic automaton over tokens.

Only one sequence of tokens is what the merges make of a word. The automaton accepts exactly
these sequences: it starts with one state that loops on every byte, and each merge (a, b) adds a
gadget. The gadget gives the arcs labelled a a new target, a copy of the old one without its arc
b, and adds arcs labelled ab, to where b led, wherever a could be followed by b. All arcs of a
label end in the same state, so there is one state for each token, and the automaton is a table
of states by labels. It is compiled for the first tokens, which make up most of a text. For all
tokens it would take V² bits (some 300 MB for 50,000), so the arcs of later ones are found by tracing the
gadgets back and then remembered. A word is encoded by following the one path that spells it.
Decoding emits the byte labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
import string
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from stargrain.llm.text import give_back, pieces

# How byte-level vocabularies split text before merging, after the space-separated chunks.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
INNER_SPACE = regex.compile(r"(?<=\S) (?=\S)")
# Encoded chunks, and pairs of neighbouring tokens, that a worker remembers before it starts anew.
REMEMBERED = 300_000
# States of the compiled table, which takes the square of it in bytes.
STATES = 4096
# Leading bytes by which tokens are looked up.
STEM = 4


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in byte-level vocabularies: a
    printable Latin-1 character stands for itself, the rest follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def compile_table(places: dict[int, int], merges: list[tuple[int, int, int]]) -> list[bytes]:
    """Rows of the transition table of the tokens in ``places`` (token: its row and column): 1 where
    the state behind the row's token has an arc labelled with the column's token.

    A merged token must come after its parts in ``merges`` and may only have a place if they have.
    """
    table = np.zeros((len(places), len(places)), np.uint8)
    merged = {token for _, _, token in merges}
    loops = [place for token, place in places.items() if token not in merged]
    table[np.ix_(loops, loops)] = 1
    for a, b, ab in merges:
        if a not in places or b not in places:
            continue
        a, b = places[a], places[b]
        # Behind ab one may go on as behind b before the merge; an arc ab stands wherever an arc a
        # does after it. The order matters where a is b: three of them are ab, a and not a, ab.
        if ab in places:
            table[places[ab]] = table[b]
        table[a, b] = 0
        if ab in places:
            table[:, places[ab]] = table[:, a]
    return [row.tobytes() for row in table]


class MergeAutomaton:
    """The automaton of a merge list. Tokens are ids; ``labels`` has their bytes."""

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]]):
        """``merges``: (left, right, merged) in order of priority."""
        self.labels = labels
        # Leading bytes: lengths of the tokens that start so, the longest first.
        stems: dict[bytes, set[int]] = {}
        for label in labels.values():
            if len(label) >= STEM:
                stems.setdefault(label[:STEM], set()).add(len(label))
        short = tuple(range(STEM - 1, 0, -1))
        shared = {s: s for s in (tuple(sorted(n, reverse=True)) + short for n in stems.values())}
        self.lengths = {
            stem: shared[tuple(sorted(n, reverse=True)) + short] for stem, n in stems.items()
        }
        self.short = short
        self.allowed: dict[int, bool] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = dict.fromkeys(labels, 0)  # token: number of its merge
        # label: arcs that the states behind it lost, with the number of the merge.
        self.missing: dict[int, dict[int, int]] = {token: {} for token in labels}
        for number, (a, b, merged) in enumerate(merges, 1):
            if merged in self.parts:
                raise ValueError(f"two merges make token {merged}")
            self.parts[merged], self.made[merged] = (a, b), number
            self.missing[a][b] = number
        # Tokens in the order of their merges; words are encoded by places in this order.
        self.tokens = sorted(labels, key=self.made.__getitem__)
        self.ids = {labels[token]: place for place, token in enumerate(self.tokens)}
        self.places = {token: place for place, token in enumerate(self.tokens[:STATES])}
        self.table = compile_table(self.places, merges)

    def allows(self, last: int, token: int) -> bool:
        """Whether the state behind the label ``last`` has an arc labelled ``token``.

        The first state behind a merged label was a copy of the one behind its right part, as
        it stood before the merge. An arc with a merged label was added where its left part had
        an arc at that time. So both are traced back, the younger one first.
        """
        parts, made, missing = self.parts, self.made, self.missing
        until = len(parts)
        while True:
            number = missing[last].get(token)
            if number is not None and number <= until:
                return False
            if made[token] >= made[last]:
                if not made[token]:
                    return True
                until = min(until, made[token])
                token = parts[token][0]
            else:
                until = min(until, made[last] - 1)
                last = parts[last][1]

    def encode_word(self, word: bytes) -> list[int]:
        """The tokens of one word. Longer arcs are tried first. All ways to a position end in the
        same arc, so a position that leads nowhere is closed for good."""
        ids, lengths, short, allowed, size = (
            self.ids, self.lengths, self.short, self.allowed, len(word)
        )
        tokens, table, states = self.tokens, self.table, len(self.table)
        if (token := ids.get(word)) is not None:
            return [tokens[token]]
        if len(allowed) > REMEMBERED:
            allowed.clear()
        out: list[int] = []
        ends, closed, at = [0], set(), 0
        while at < size:
            for length in lengths.get(word[at : at + STEM], short):
                end = at + length
                if end > size or end in closed:
                    continue
                token = ids.get(word[at:end])
                if token is None:
                    continue
                if out:
                    last = out[-1]
                    if last < states and token < states:
                        fits = table[last][token]
                    elif (fits := allowed.get(pair := last << 32 | token)) is None:
                        fits = allowed[pair] = self.allows(tokens[last], tokens[token])
                    if not fits:
                        continue
                out.append(token)
                ends.append(end)
                break
            else:
                if not out:
                    raise ValueError(f"the vocabulary lacks a byte of {word[:100]}")
                closed.add(ends.pop())
                out.pop()
            at = ends[-1]
        return [tokens[token] for token in out]


class Codec(dict):
    """Encodes whole texts with a byte-level tokenizer file's vocabulary, and decodes them.

    The dictionary itself remembers chunks: text between single inner spaces, which no token
    crosses, to little-endian unsigned 32-bit ids of the chunk with the space before it.
    """

    def __init__(self, spec: str):
        super().__init__()
        model = json.loads(spec)
        vocab, alphabet = model["model"]["vocab"], byte_alphabet()
        merges = [
            tuple(m.split(" ")) if isinstance(m, str) else tuple(m)
            for m in model["model"]["merges"]
        ]
        self.special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        words = {v: bytes(map(alphabet.__getitem__, k)) for k, v in vocab.items() if k not in self.special}
        self.automaton = MergeAutomaton(
            words, [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        )
        self.marks = (
            regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
            if self.special
            else None
        )
        self.labels = words | {v: k.encode() for k, v in self.special.items()}

    def tokens(self, text: str) -> list[int]:
        """Ids of a text that is split nowhere before."""
        encode = self.automaton.encode_word
        if not any(mark in text for mark in self.special):
            return [i for word in SPLIT.findall(text) for i in encode(word.encode())]
        return [
            i
            for part in self.marks.split(text)
            for i in ([self.special[part]] if part in self.special else self.tokens(part))
        ]

    def chunk(self, text: str) -> bytes:
        return array("I", self.tokens(text)).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise KeyError(piece)  # its white space may belong to a longer run
        if len(self) >= REMEMBERED:
            self.clear()
        body = piece.rstrip(string.punctuation)
        if body != piece and body[-1:].isalnum() and not any(mark in piece for mark in self.special):
            # Punctuation after a letter or digit is a word of its own.
            ids = self[body] + self.chunk(piece[len(body) :])
        else:
            ids = self.chunk(" " + piece)
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of the whole text."""
        first, *rest = text.split(" ")
        try:
            if first[-1:].isspace() or not first and rest:
                raise KeyError(first)
            return self.chunk(first) + b"".join(map(self.__getitem__, rest))
        except KeyError:
            first, *rest = INNER_SPACE.split(text)
            return self.chunk(first) + b"".join([self.chunk(" " + r) for r in rest])

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that form no character become U+FFFD."""
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.labels.__getitem__, tokens)).decode("utf-8", "replace")


@lru_cache(1)
def _codec(spec: str) -> Codec:
    """The codec of a worker process, which outlives a task."""
    return Codec(spec)


def _mapped(
    spec: str, text_col: str, columns: Callable, keep: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = _codec(spec) if keep else Codec(spec)
    for part in pieces(batches, text_col, 1 << 20):
        ids = [codec.encode(t or "") for t in part.column(text_col).to_pylist()]
        kept = {n: part.column(n) for n in part.schema.names if n != text_col}
        new = {"n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64())}
        yield pa.RecordBatch.from_pydict(kept | new | columns(codec, ids))
    if not keep:
        del codec
        give_back()


def _ids(codec: Codec, ids: list[bytes]) -> dict[str, pa.Array]:
    return {"ids": pa.array(ids, pa.binary())}


def _digests(codec: Codec, ids: list[bytes]) -> dict[str, pa.Array]:
    decoded = (codec.decode(i).encode() for i in ids)
    return {
        "ids_sha256": pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
        "decoded_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in decoded]),
    }


def _encoded(
    docs: DataFrame, tokenizer: str, id_col: str, text_col: str, columns: Callable, keep: bool, schema: str
) -> DataFrame:
    with open(tokenizer, encoding="utf-8") as f:
        spec = f.read()
    rows = docs.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(
        partial(_mapped, spec, text_col, columns, keep), f"`{id_col}` {kind}, n_tokens long, {schema}"
    )


def encode_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id, n_tokens and ids (little-endian unsigned 32-bit).

    ``tokenizer`` is the path of a byte-level BPE file in the tokenizers library's JSON format;
    it is read where the job starts and sent to the tasks (a few MB). Strings of special tokens
    become these tokens. NULL and empty text has no tokens. Each task builds its own codec and drops it,
    which takes about a second but leaves the workers' memory to the next job.
    """
    return _encoded(docs, tokenizer, id_col, text_col, _ids, False, "ids binary")


def encoding_digests(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Like ``encode_documents`` with SHA-256 digests of the ids and of the text decoded from
    them in place of the ids, to compare encodings without keeping them."""
    return _encoded(
        docs, tokenizer, id_col, text_col, _digests, True, "ids_sha256 string, decoded_sha256 string"
    )

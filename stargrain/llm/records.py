"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A record file is a sequence of frames: the payload's length (8 bytes), a masked checksum of
these 8 bytes, the payload, a masked checksum of the payload, and a line feed; integers are
little-endian. The payload is the document's id (1 byte that tells whether it is NULL, 8 bytes)
and its token ids, each 2 or 4 bytes wide, as the first byte of the payload tells. The checksum
is CRC-32, rotated right by 15 bits plus a constant, so that a checksum stored inside checked
data doesn't cancel out. Spark's text writer writes the frames, so files appear as a whole or not
at all and may lie in any store that Spark writes to.
"""

from __future__ import annotations

import json
import os
import re
import string
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stargrain.llm.text import pieces, utf8
from stargrain.session import shuffle_partitions

MASK_DELTA = 0xA282EAD8
HEAD = struct.Struct("<BBq")
# A reader holds one file at a time; files end after so many records.
RECORDS_PER_FILE = 10_000
REMEMBERED = 500_000
# Words that the tokenizer takes as one unit, so that many can be encoded together.
_UNIT = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_UNIT_LETTERS = "".join(c for c in map(chr, range(0x41, 0x100)) if _UNIT.fullmatch(c))
_PUNCTUATION = string.punctuation.encode()
_TOGETHER = 1000


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join(
        (
            length,
            struct.pack("<I", masked_checksum(length)),
            payload,
            struct.pack("<I", masked_checksum(payload)),
        )
    )


def frames(data: bytes) -> Iterator[tuple[int, bytes]]:
    """(offset, payload) of every frame of a record file; ValueError on damaged data."""
    at = 0
    while at < len(data):
        length, check = struct.unpack_from("<QI", data, at)
        if masked_checksum(data[at : at + 8]) != check:
            raise ValueError(f"damaged length at byte {at}")
        payload = data[at + 12 : at + 12 + length]
        if len(payload) != length or data[at + 12 + length : at + 16 + length] != struct.pack(
            "<I", masked_checksum(payload)
        ):
            raise ValueError(f"damaged record at byte {at}")
        yield at, payload
        at += length + 17


def unpack(payload: bytes) -> tuple[int | None, np.ndarray]:
    """Document id and token ids of a payload."""
    width, missing, doc_id = HEAD.unpack_from(payload)
    return None if missing else doc_id, np.frombuffer(payload, f"<u{width}", offset=HEAD.size)


def _letter_tokenizer(spec: str):
    """A tokenizer for runs of Latin letters that are lower-cased, separated by spaces. It leaves out
    the steps that don't change such text; None if the tokenizer has other steps."""
    from tokenizers import Tokenizer

    parts = json.loads(spec)
    steps = parts["normalizer"] or {"normalizers": []}
    names = {step["type"] for step in steps.get("normalizers", [steps])}
    spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    replaced = [s for s in steps.get("normalizers", []) if s["type"] == "Replace" and s != spaces]
    if replaced or "Lowercase" not in names or names - {"NFC", "Lowercase", "Replace"}:
        return None
    split = Tokenizer.from_str(spec).pre_tokenizer
    if split is None or len(split.pre_tokenize_str(_UNIT_LETTERS.lower())) != 1:
        return None
    kinds = parts["pre_tokenizer"].get("pretokenizers", [parts["pre_tokenizer"]])
    as_bytes = [k for k in kinds if k["type"] == "ByteLevel"]
    parts["normalizer"], parts["added_tokens"] = None, []
    parts["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, *as_bytes]}
    return Tokenizer.from_str(json.dumps(parts))


class Words(dict):
    """Ids of words, as little-endian bytes of ``width`` each. No token crosses white space, so texts are
    encoded by their words, and only words that aren't remembered are given to the tokenizer."""

    def __init__(self, spec: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        self.letters = _letter_tokenizer(spec)
        vocab, suffix = self.tokenizer.get_vocab(), json.loads(spec)["model"].get("end_of_word_suffix")
        self.width = 2 if max(*vocab.values(), end_id) < 1 << 16 else 4
        self.marks = [t["content"].encode() for t in json.loads(spec).get("added_tokens", [])]
        # Tokens that close a unit, where the vocabulary marks them.
        self.closing = np.zeros(max(vocab.values()) + 1, bool)
        self.closing[[i for token, i in vocab.items() if suffix and token.endswith(suffix)]] = True

    def _encode(self, texts: list[str], tokenizer=None) -> list[np.ndarray]:
        found = (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, f"<u{self.width}") for e in found]

    def learn(self, words: set[bytes]) -> None:
        texts = [(w, w.decode()) for w in words]
        units = [(w, t) for w, t in texts if _UNIT.fullmatch(t)] if self.closing.any() else []
        if units:
            lines = [" ".join(t for _, t in units[i : i + _TOGETHER]) for i in range(0, len(units), _TOGETHER)]
            if self.letters:
                lines = [line.lower() for line in lines]
            ids = np.concatenate(self._encode(lines, self.letters))
            ends = ((np.flatnonzero(self.closing[ids]) + 1) * self.width).tolist()
            data = ids.tobytes()
            self.update((w, data[a:b]) for (w, _), a, b in zip(units, [0, *ends], ends, strict=False))
            if len(ends) != len(units):
                raise ValueError("the tokenizer splits a run of letters into several units")
        rest = [(w, t) for w, t in texts if w not in self]
        self.update((w, i.tobytes()) for (w, _), i in zip(rest, self._encode([t for _, t in rest])))


@lru_cache(1)
def _words(spec: str, end_id: int) -> Words:
    """The words that a worker process remembers; they outlive a task."""
    return Words(spec, end_id)


def _framed(
    spec: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encodes texts and frames them."""
    known = _words(spec, end_id)
    end = end_id.to_bytes(known.width, "little")
    lowers = '"Lowercase"' in spec  # then A-Z may be lower-cased before words are looked up
    for part in pieces(batches):
        texts = utf8(part, "text")
        marks = [mark for mark in known.marks if any(mark in t for t in texts)]
        texts = [(t.lower() if lowers and b"<|" not in t else t).split() for t in texts]
        if len(known) > REMEMBERED:
            known.clear()
        new: set[bytes] = set()
        for words in texts:
            new.update(filterfalse(known.__contains__, words))
        # Punctuation after a letter is a unit of its own.
        ends = ((w, len(w.rstrip(_PUNCTUATION))) for w in new if w[-1] in _PUNCTUATION)
        closed = [(w, w[:at], w[at:]) for w, at in ends if w[at - 1 : at].isalpha()]
        if marks:
            closed = [c for c in closed if not any(mark in c[0] for mark in marks)]
        new.difference_update([w for w, _, _ in closed])
        new.update(w for _, *parts in closed for w in parts if w not in known)
        known.learn(new)
        known.update((w, known[body] + known[tail]) for w, body, tail in closed)
        heads = (HEAD.pack(known.width, i is None, i or 0) for i in part.column("id").to_pylist())
        rows = [frame(head + b"".join(map(known.__getitem__, words)) + end) for head, words in zip(heads, texts)]
        yield pa.RecordBatch.from_pydict({"frame": pa.array(rows, pa.binary())})


def write_records(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the token ids of every document, each closed by ``end_id``, to record files in a
    new ``folder``, in ascending id order (NULL last) across the files' names.

    ``tokenizer``: path of a tokenizers JSON file whose tokens don't cross white space. NULL and
    empty texts give the end id alone; repeated rows are written as often as they stand.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = f.read()
    last = F.col("id").asc_nulls_last()
    (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange(shuffle_partitions(docs.sparkSession), last)
        .sortWithinPartitions(last)
        .mapInArrow(partial(_framed, spec, end_id), "frame binary")
        .select(F.col("frame").cast("string"))
        .write.option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(folder, lineSep="\n")
    )


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows of whole record files."""
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            rows, before = [], 0
            for offset, payload in frames(content.as_py()):
                doc_id, ids = unpack(payload)
                crc = zlib.crc32(ids.astype("<u4").tobytes())
                rows.append((path, offset, len(payload), doc_id, before, len(ids), crc))
                before += len(ids)
            columns = list(zip(*rows)) or [[]] * 7
            kinds = [pa.string(), *[pa.int64()] * 6]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["file", "offset", "length", "id", "before", "n_tokens", "ids_crc32"],
            )


def write_index(spark: SparkSession, folder: str, index: str, id_col: str = "doc_id") -> DataFrame:
    """Read the record files of ``folder`` back, check them and write their offset index.

    The index has one row per record: file, offset and length (of the payload), the document's
    id, start (token ids of all records before it), n_tokens and ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers). A shuffled reader takes its rows in any order and
    reads ``length`` + 17 bytes at ``offset``.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    listed = files.select("path", "content").mapInArrow(
        _listed,
        "file string, offset long, length long, id long, before long, n_tokens long, "
        "ids_crc32 long",
    )
    listed.write.parquet(f"{index}/records")
    records = spark.read.parquet(f"{index}/records")
    # One row per file, in the order of the writer's tasks and of the files of a task.
    number = [F.regexp_extract("file", p, 1).cast("int") for p in (r"part-(\d+)", r"-c(\d+)")]
    earlier = Window.orderBy(*number).rowsBetween(Window.unboundedPreceding, -1)
    files = records.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    files = files.withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    records.join(files, "file").select(
        F.col("id").alias(id_col),
        (F.col("base") + F.col("before")).alias("start"),
        "n_tokens", "ids_crc32", "file", "offset", "length",
    ).write.parquet(f"{index}/index")
    return spark.read.parquet(f"{index}/index")

"""A language model in a memory-mapped trie of n-grams, and the scores of texts.

The first level holds the hashes of all words in ascending order with their counts. An entry of a
deeper level is a context (the position of the words before in the level above) and the word that
follows it, as one number: context * fan + word. The word is stored relative to its context: in
the second level as its position in the first, and in the third as its place among the successors
of the word before it, which are fewer than all words. So each level is one ascending sequence in
which a context's successors stand together. It is stored in Elias-Fano form: the low bits of each
number side by side, the high bits as gaps in a bit string, which serve as pointers to the
successors. Beside it stand quantised probabilities. Tasks build the levels in segments from
grouped counts. Tasks map the segment files into memory, so a model may be larger than that: from
the shared folder where it is mounted, and else from a copy that every executor fetches.

Probabilities are interpolated: an n-gram keeps its count less a discount, and what its context has
left goes to the context without its first word. The share of a single word is
(count + 1) / (tokens + words + 1).
"""

from __future__ import annotations

import mmap
import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargrain.llm.records import frame
from stargrain.llm.text import give_back, pieces, utf8, word_hashes
from stargrain.session import new_work_dir, shuffle_partitions

# Hash that stands for the end of a text.
END = np.uint64(0x0123456789ABCDEF)
DISCOUNT = 0.75
# Words of the longest n-grams.
ORDER = 3
# Steps of a stored logarithm: 16 bits reach down to 10 ** -16.
STEPS = 4096.0
# Numbers that are packed at a time.
_PACKED = 1 << 15
# Bytes of text that are counted at a time: more of them share more n-grams, and shuffle fewer rows.
_PIECE = 4 << 20


class Sequence:
    """Ascending distinct unsigned numbers in Elias-Fano form."""

    @staticmethod
    def pack(values: np.ndarray) -> bytes:
        n, base = len(values), int(values[0])
        values = values - np.uint64(base)
        low = min(56, max(0, (int(values[-1]) // n).bit_length() - 1))
        lows = np.zeros((n * low + 63) // 64 * 8 + 8, np.uint8)
        for at in range(0, n, _PACKED):  # a multiple of 8 numbers fills whole bytes
            part = values[at : at + _PACKED]
            # Bit b of number i stands at i * low + b.
            bits = (part[:, None] >> np.arange(low, dtype=np.uint64)).astype(np.uint8) & np.uint8(1)
            packed = np.packbits(bits, bitorder="little")
            lows[at * low // 8 : at * low // 8 + len(packed)] = packed
        highs = (values >> np.uint64(low)).astype(np.int64)
        gaps = np.ones((int(highs[-1]) + n + 1) // 64 * 64 + 64, np.uint8)  # 1: next high part
        gaps[highs + np.arange(n)] = 0
        lows, gaps = lows.tobytes(), np.packbits(gaps, bitorder="little").tobytes()
        before = np.cumsum(np.bitwise_count(np.frombuffer(gaps, "<u8")), dtype="<i8").tobytes()
        return struct.pack("<5Q", n, base, low, len(lows), len(gaps)) + lows + gaps + before

    def __init__(self, data, at: int):
        self.n, self.base, self.low, lows, gaps = struct.unpack_from("<5Q", data, at)
        at += 40
        # A view of 8 bytes from every byte on, to read bits at any place.
        self.lows = np.ndarray((lows - 7,), "<u8", data, at, (1,))
        self.gaps = np.frombuffer(data, "<u8", gaps // 8, at + lows)
        self.before = np.frombuffer(data, "<i8", gaps // 8, at + lows + gaps)
        self.end = at + lows + 2 * gaps

    def _pointer(self, high: np.ndarray) -> np.ndarray:
        """Numbers whose high part is smaller than ``high``."""
        word = np.minimum(np.searchsorted(self.before, high), len(self.gaps) - 1)
        rest = high - np.where(word, self.before[word - 1], 0)  # the rest-th one in this word
        bits, place = self.gaps[word], np.zeros(len(high), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            part = (bits >> place.astype(np.uint64)) & np.uint64((1 << width) - 1)
            ones = np.bitwise_count(part).astype(np.int64)
            after = rest > ones
            rest = rest - np.where(after, ones, 0)
            place += np.where(after, width, 0)
        return np.where(high > 0, word * 64 + place + 1 - high, 0)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Positions of ``keys``, -1 for those that are missing."""
        out = np.full(len(keys), -1, np.int64)
        keys = keys - np.uint64(self.base)  # smaller keys wrap around to very large ones
        high = keys >> np.uint64(self.low)
        asked = np.flatnonzero(high < np.uint64(self.before[-1]))
        high = high[asked].astype(np.int64)
        wanted = keys[asked] & np.uint64((1 << self.low) - 1)
        left, right = self._pointer(high), np.minimum(self._pointer(high + 1), self.n)
        while len(asked):
            open_ = left < right
            asked, wanted, left, right = asked[open_], wanted[open_], left[open_], right[open_]
            middle = (left + right) // 2
            bit = middle * self.low
            low = self.lows[bit >> 3] >> (bit & 7).astype(np.uint64)
            low &= np.uint64((1 << self.low) - 1)
            hit = low == wanted
            out[asked[hit]] = middle[hit]
            left = np.where(low < wanted, middle + 1, left)
            right = np.where(low < wanted, right, np.where(hit, left, middle))
        return out


def _quantised(shares: np.ndarray) -> np.ndarray:
    logs = -np.log10(np.maximum(shares, 1e-15)) * STEPS
    return np.minimum(np.rint(logs), 65535).astype("<u2")


def _padded(data: bytes) -> bytes:
    """Up to the next multiple of 8 bytes, as numpy copies arrays that aren't aligned."""
    return data + bytes(-len(data) % 8)


class Segment:
    """A range of a level's entries. Those of deeper levels also tell, for each context from
    ``context`` on, what it leaves to shorter ones and where its successors start; the last of
    these numbers stand for contexts without successors."""

    def __init__(self, level: int, offset: int, data, at: int):
        self.offset, self.keys = offset, Sequence(data, at)
        at, n = self.keys.end, self.keys.n
        self.values = np.frombuffer(data, "<u8" if level == 1 else "<u2", n, at)
        if level > 1:
            at += (2 * n + 7) // 8 * 8
            self.context, size = struct.unpack_from("<2Q", data, at)
            self.left = np.frombuffer(data, "<u2", size, at + 16)
            if level < ORDER:
                self.starts = np.frombuffer(data, "<u4", size, at + 16 + (2 * size + 7) // 8 * 8)


class Trie:
    """The segment files of the levels (paths, or names of fetched files), mapped into memory.
    ``fans`` has, for each level, the most successors of a context; for the first, the number of
    words."""

    def __init__(self, files: list[str], tokens: int, fans: tuple[int, ...]):
        self.tokens, self.fans = tokens, fans
        self.levels: list[list[Segment]] = [[] for _ in range(ORDER + 2)]
        for name in files:
            with open(name if name.startswith("/") else SparkFiles.get(name), "rb") as f:
                data = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
            at = 0
            while at < len(data):
                (length,) = struct.unpack_from("<Q", data, at)
                level, offset = struct.unpack_from("<2Q", data, at + 12)
                self.levels[level].append(Segment(level, offset, data, at + 32))
                at += length + 17
        for segments in self.levels:
            segments.sort(key=lambda s: s.offset)

    def look_up(self, level: int, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """Of each key: its position in a level (-1: missing), what is stored there (or 0), the
        share that it leaves to shorter contexts, and the position of its first successor."""
        keys, back = np.unique(keys, return_inverse=True)
        place, value = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
        firsts = np.array([s.keys.base for s in self.levels[level]], np.uint64)
        cuts = [*np.searchsorted(keys, firsts).tolist(), len(keys)]
        for segment, a, b in zip(self.levels[level], cuts, cuts[1:]):
            if a < b:
                at = segment.keys.find(keys[a:b])
                place[a:b] = np.where(at < 0, -1, at + segment.offset)
                value[a:b] = np.where(at < 0, 0, segment.values[at])
        left, start = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        known = np.flatnonzero(place >= 0)
        contexts = place[known]  # ascending, as the keys are
        cuts = np.searchsorted(contexts, [s.context for s in self.levels[level + 1]]).tolist()
        for segment, a, b in zip(self.levels[level + 1], cuts, [*cuts[1:], len(known)]):
            if a < b:
                at = np.minimum(contexts[a:b] - segment.context, len(segment.left) - 1)
                left[known[a:b]] = segment.left[at]
                if level + 1 < ORDER:
                    start[known[a:b]] = segment.starts[at] + segment.offset
        return place[back], value[back], (10 ** (-left / STEPS))[back], start[back]

    def read(self, tokens: np.ndarray, starts: np.ndarray) -> tuple[list[tuple], np.ndarray]:
        """For each level, every token's position (-1: missing), what is stored there, and the
        share that its context leaves to shorter ones; and the keys of the level to come."""

        def of_context(values: np.ndarray, none: int) -> np.ndarray:
            values = np.concatenate(([none], values[:-1]))
            values[starts] = none
            return values

        found, asked, keys = [], np.arange(len(tokens)), tokens
        left, first = np.ones(len(tokens)), np.zeros(len(tokens), np.int64)
        for level, fan in enumerate(self.fans, 1):
            place, value = np.full(len(tokens), -1, np.int64), np.zeros(len(tokens), np.int64)
            rest, start = np.ones(len(tokens)), np.zeros(len(tokens), np.int64)
            place[asked], value[asked], rest[asked], start[asked] = self.look_up(level, keys)
            found.append((place, value, left))
            context = of_context(place, -1)
            # An n-gram is only there if its words without the first are.
            asked = np.flatnonzero((context >= 0) & (place >= 0))
            keys = (context[asked] * fan + place[asked] - first[asked]).astype(np.uint64)
            left, first = of_context(rest, 1), of_context(start, 0)
        return found, keys

    def score(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """Token counts and log10 probabilities of texts."""
        tokens, starts = _tokens(texts)
        found, counts = [], np.zeros(len(tokens), np.int64)
        if self.fans:
            (_, counts, _), *found = self.read(tokens, starts)[0]
        single = (counts + 1) / (self.tokens + sum(self.fans[:1]) + 1)
        share = single
        for place, value, left in found:
            share = np.where(place >= 0, 10 ** (-value / STEPS), 0) + left * share
        return {
            "n_tokens": np.diff([*starts.tolist(), len(tokens)]),
            "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10(single), starts),
            "score": np.add.reduceat(np.log10(share), starts),
        }


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each followed by the end, and the start of each text."""
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    return np.insert(words, ends, END), ends - counts + np.arange(len(texts))


def _planes(values: np.ndarray) -> bytes:
    """Numbers of 8 bytes with all first bytes side by side, then all second ones, and so on:
    small numbers are then mostly zeros in a row, which shrink when shuffled."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _packed(keys: np.ndarray, counts: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    """A row for each bucket, with the steps between its keys; ``bucket`` ascends, and so do the
    keys of each."""
    names, first = np.unique(bucket, return_index=True)
    cuts = [*first.tolist(), len(keys)]
    parts = list(zip(cuts, cuts[1:]))
    steps = [_planes(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in parts]
    return pa.RecordBatch.from_pydict(
        {
            "bucket": pa.array(names.astype(np.int64)),
            "keys": pa.array(steps, pa.binary()),
            "counts": pa.array([_planes(counts[a:b]) for a, b in parts], pa.binary()),
        }
    )


def _counted(
    buckets: int, model: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Counts of the entries of the level that the model lacks next, in some megabytes of text at a
    time."""
    trie = Trie(*model)
    for part in pieces(batches, size=_PIECE):
        keys, starts = _tokens(utf8(part, "text"))
        if trie.fans:
            keys = trie.read(keys, starts)[1]
        keys, counts = np.unique(keys, return_counts=True)
        if trie.fans:  # spread, as a frequent word has many successors
            bucket = (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(buckets)
            order = np.argsort(bucket.astype(np.int16 if buckets < 1 << 15 else int), kind="stable")
            keys, counts, bucket = keys[order], counts[order], bucket[order]
        else:  # by leading bits, so that the buckets ascend
            bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        if len(keys):
            yield _packed(keys, counts, bucket)


def _summed(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([np.cumsum(_numbers(k.as_py())) for k in table.column("keys")])
    counts = np.concatenate([_numbers(c.as_py()) for c in table.column("counts")]).astype(np.int64)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


def _merged(width: int, table: pa.Table) -> pa.Table:
    """A bucket's total counts, dealt anew by ranges of ``width``, in which a context's
    successors meet."""
    keys, counts = _summed(table)
    return pa.Table.from_batches([_packed(keys, counts, keys // np.uint64(width))])


def _segment(table: pa.Table, size: int, total: int, data: bytes) -> pa.Table:
    give_back()
    bucket = table.column("bucket")[0].as_py()
    return pa.table({"bucket": [bucket], "size": [size], "total": [total], "data": [data]})


def _word_segment(table: pa.Table) -> pa.Table:
    """Words with their counts; the total is the number of tokens."""
    keys, counts = _summed(table)
    data = Sequence.pack(keys) + counts.astype("<u8").tobytes()
    return _segment(table, len(keys), int(counts.sum()), data)


def _gram_segment(level: int, fan: int, table: pa.Table) -> pa.Table:
    """Entries of a deeper level; the total is the most successors of a context."""
    keys, counts = _summed(table)
    contexts, first = np.unique(keys // np.uint64(fan), return_index=True)
    sizes, totals = np.diff(first, append=len(keys)), np.add.reduceat(counts, first)
    shares = (counts - DISCOUNT) / np.repeat(totals, sizes)
    base = int(contexts[0])
    at = (contexts - np.uint64(base)).astype(np.int64)
    left, starts = np.zeros(at[-1] + 2, "<u2"), np.zeros(at[-1] + 2, "<u4")
    left[at], starts[at] = _quantised(DISCOUNT * sizes / totals), first
    data = Sequence.pack(keys) + _padded(_quantised(shares).tobytes())
    data += struct.pack("<2Q", base, len(left)) + _padded(left.tobytes())
    data += _padded(starts.tobytes()) if level < ORDER else b""
    return _segment(table, len(keys), int(sizes.max()), data)


def _framed(
    level: int, offsets: dict[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bucket, data in zip(batch.column("bucket").to_pylist(), batch.column("data")):
            # With this padding, the data of each frame starts at a multiple of 8 bytes.
            payload = struct.pack("<2Q4x", level, offsets[bucket]) + data.as_py() + bytes(3)
            yield pa.RecordBatch.from_pydict({"frame": pa.array([frame(payload)], pa.binary())})


def _publish(segments: DataFrame, level: int, folder: str) -> tuple[list[str], int, list[int]]:
    """Write the segments of a level to files in the shared folder. Only from a store that isn't
    mounted as a file system does every executor fetch them when it next starts a task. Returns the
    files, the number of entries and the segments' totals; the driver sees a few numbers for each
    segment."""
    spark = segments.sparkSession
    segments.write.parquet(f"{folder}/segments-{level}")
    segments = spark.read.parquet(f"{folder}/segments-{level}")
    offsets, entries, totals = {}, 0, []
    for bucket, size, total in segments.select("bucket", "size", "total").orderBy("bucket").collect():
        offsets[bucket] = entries
        entries += size
        totals.append(total)
    framed = segments.select("bucket", "data").mapInArrow(partial(_framed, level, offsets), "frame binary")
    framed.select(F.col("frame").cast("string")).write.text(f"{folder}/level-{level}", lineSep="\n")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*")
    paths = [r[0] for r in files.load(f"{folder}/level-{level}").where("length > 0").select("path").collect()]
    if all(path.startswith("file:") for path in paths):
        return [path.removeprefix("file:") for path in paths], entries, totals
    for path in paths:
        spark.sparkContext.addFile(path)
    return [path.rsplit("/", 1)[1] for path in paths], entries, totals


_COUNTS = "bucket long, keys binary, counts binary"
_SEGMENT = "bucket long, size long, total long, data binary"


def _next_level(texts: DataFrame, model: tuple, contexts: int, buckets: int) -> DataFrame:
    """Segments of the level below the model's deepest one, which has so many entries."""
    level, fan = len(model[2]) + 1, model[2][-1]
    width = -(-contexts // buckets) * fan
    found = texts.mapInArrow(partial(_counted, buckets, model), _COUNTS)
    found = found.groupBy("bucket").applyInArrow(lambda table: _merged(width, table), _COUNTS)
    return found.groupBy("bucket").applyInArrow(lambda table: _gram_segment(level, fan, table), _SEGMENT)


def train(docs: DataFrame, text_col: str = "text") -> tuple[list[str], int, tuple[int, ...]]:
    """A model of all texts of ``docs``: its segment files, its number of tokens, and the number
    of words and of the most successors of a context in each deeper level.

    Tokens are the words between ASCII white space, A-Z lower-cased, and one end for each text.
    Every run of up to ``ORDER`` tokens of a text counts, also if it occurs once.
    """
    folder, buckets = new_work_dir(docs.sparkSession, "lm"), shuffle_partitions(docs.sparkSession)
    texts = docs.select(F.col(text_col).alias("text"))
    found = texts.mapInArrow(partial(_counted, buckets, ([], 0, ())), _COUNTS)
    files, entries, totals = _publish(found.groupBy("bucket").applyInArrow(_word_segment, _SEGMENT), 1, folder)
    tokens, fans = sum(totals), (entries,) if entries else ()
    while entries and len(fans) < ORDER:
        found = _next_level(texts, (files, tokens, fans), entries, buckets)
        more, entries, totals = _publish(found, len(fans) + 1, folder)
        if entries:
            files, fans = files + more, (*fans, max(totals))
    return files, tokens, fans


def _scores(model: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = Trie(*model)
    for part in pieces(batches):
        kept = {n: part.column(n) for n in part.schema.names if n != "text"}
        scores = trie.score(utf8(part, "text"))
        yield pa.RecordBatch.from_pydict(kept | {n: pa.array(v) for n, v in scores.items()})


def score_documents(
    docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id, held_out, n_tokens, n_known (tokens that the model
    has seen), train_tokens, base_score (log10 probability by single words) and score.

    The model learns from the rows where ``held_out`` isn't true and scores all. NULL and empty
    texts are one token, the end. With nothing to learn from, every token is unknown.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text")
    )
    model = train(rows.where("not held_out"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    return rows.mapInArrow(partial(_scores, model), schema).select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known",
        F.lit(model[1]).cast("long").alias("train_tokens"), "base_score", "score",
    )

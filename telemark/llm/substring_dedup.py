"""Removal of passages that stand earlier in the corpus, word by word.

A passage of 20 words that also starts earlier is a repeat, and every word
in one is removed.  Passages are dealt to shards by content: each has an
anchor, the smallest of its five-word runs by hash, so equal passages meet.
A shard's texts are put into a compressed FM-index, and backward search for
all their passages tells where each occurs first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.llm.fm_index import FMIndex
from telemark.llm.words import chunks, run_keys, split_words, within

PASSAGE = 20
ANCHOR = 5
#: Passages in a row with one anchor that stay together at most.
RUN = 64
#: An anchor with more occurrences is so common that its passages are dealt one by one.
COMMON = 20_000
#: Words that one index holds, but for a single anchor's.
INDEX_WORDS = 250_000


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of passages with the same anchor: anchor, document, first word, passages, places of the anchor."""
    for batch in batches:
        for part in chunks(batch):
            words = split_words(part.column("text"))
            start = within(words.first, PASSAGE)
            if not len(start):
                continue
            least = run_keys(words.key, ANCHOR)
            place = np.arange(len(least), dtype=np.int32)
            for step in (1, 2, 4, 8):  # the first minimum over 16 runs, doubling
                later = least[step:] < least[:-step]
                least, place = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step])
            anchor, place = least[start], place[start]
            new = np.ones(len(start), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
            at = np.arange(len(start))
            new |= (at - np.maximum.accumulate(np.where(new, at, 0))) % RUN == 0
            begin = np.flatnonzero(new)
            moved = np.cumsum(np.append(0, place[1:] != place[:-1]))
            places = moved[np.append(begin[1:], len(start)) - 1] - moved[begin] + 1
            doc = np.searchsorted(words.first, start[begin], "right") - 1
            count = np.diff(np.append(begin, len(start)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[begin].view(np.int64)), part.column("doc_id").take(pa.array(doc)), pa.array((start[begin] - words.first[doc]).astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(places.astype(np.int32))],
                ["anchor", "doc_id", "start", "passages", "places"],
            )


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed one by one, as they are shuffled more than once."""
    codec = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        texts = [None if t is None else codec.compress(t.encode()) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary())], ["doc_id", "packed"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Undo ``_packed``, a few texts at a time."""
    codec = zstandard.ZstdDecompressor()
    for batch in batches:
        for part in chunks(batch, "packed"):
            texts = pa.array([None if t is None else codec.decompress(t) for t in part.column("packed").to_pylist()], pa.binary()).cast(pa.string())
            yield part.append_column("text", texts)


def _written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of every run, single-spaced; runs of common anchors passage by passage.

    Of a common passage only the first in each batch is written out.  The others
    are repeats as they are: they have no text, are joined where they follow each
    other, and are spread over all shards.
    """
    for part in _unpacked(batches):
        words = split_words(part.column("text"), keys=False)
        data = words.data.tobytes()
        ids = part.column("doc_id").to_pylist()
        out: list[tuple[int, int, int, int, bytes | None]] = []
        firsts: dict[bytes, tuple[int, int]] = {}
        for i in sorted(range(len(part)), key=ids.__getitem__):
            first = int(words.first[i])
            for run in sorted(part.column("runs")[i].as_py(), key=lambda r: r["start"]):
                common = run["common"]
                for at in range(run["start"], run["start"] + run["passages"]) if common else (run["start"],):
                    count = 1 if common else run["passages"]
                    text = b" ".join(data[words.start[first + at] : words.end[first + at + count + PASSAGE - 2]].split())
                    key = run["anchor"]
                    if common:
                        digest = hashlib.blake2b(text, digest_size=16).digest()
                        key = int.from_bytes(digest[:8], "little", signed=True)
                        if firsts.setdefault(digest, (ids[i], at)) != (ids[i], at):
                            key, text = key ^ hash((ids[i], at)), None
                            if out and out[-1][0] == i and out[-1][4] is None and out[-1][2] + out[-1][3] == at:
                                out[-1] = (*out[-1][:3], out[-1][3] + 1, None)
                                continue
                    out.append((i, key, at, count, text))
        if out:
            doc, key, at, count, text = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key, pa.int64()), part.column("doc_id").take(pa.array(doc)), pa.array(at, pa.int32()), pa.array(count, pa.int32()), pa.array(text, pa.binary()).cast(pa.string())],
                ["anchor", "doc_id", "start", "passages", "text"],
            )


def _spans(shard: pa.Table, row: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    begin = shard["start"].to_numpy().astype(np.int64)[row]
    return pa.RecordBatch.from_arrays([shard["doc_id"].combine_chunks().take(pa.array(row)), pa.array(begin + start), pa.array(begin + end)], ["doc_id", "start", "end"])


def _repeats(shard: pa.Table) -> Iterator[pa.RecordBatch]:
    """Passages of a shard's texts that occur earlier in it, as spans of words."""
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")]).combine_chunks()
    ids, start = shard["doc_id"].to_numpy(), shard["start"].to_numpy()
    again = np.zeros(len(shard), bool)  # rows that share an id are one document
    again[1:] = (ids[1:] == ids[:-1]) & (start[1:] == start[:-1])
    shard = shard.filter(pa.array(~again))
    count = shard["passages"].to_numpy().astype(np.int64)

    # Equal texts are one text to the index; all but the first are repeats as they are.
    number = shard["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    _, first = np.unique(number, return_index=True)
    first.sort()
    copied = np.setdiff1d(np.arange(len(shard)), first)
    yield _spans(shard, copied, np.zeros(len(copied), np.int64), count[copied] + PASSAGE - 1)

    words = split_words(shard["text"].combine_chunks().take(pa.array(first)))
    _, symbol = np.unique(words.key, return_inverse=True)
    begin = words.first[:-1] + np.arange(len(first))
    row = np.repeat(np.arange(len(first)), count[first])
    inner = np.arange(len(row)) - np.repeat(np.cumsum(count[first]) - count[first], count[first])
    place = begin[row] + inner
    repeated = FMIndex(np.insert(symbol + 1, words.first[1:], 0)).first_places(place, PASSAGE) < place
    row, inner = row[repeated], inner[repeated]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (inner[1:] != inner[:-1] + 1)
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(row)) - 1 if len(row) else head
    yield _spans(shard, first[row[head]], inner[head], inner[tail] + PASSAGE)


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a partition ordered by anchor into shards and search each."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        known = batch.filter(batch.column("text").is_null())
        if len(known):
            start = known.column("start").cast(pa.int64())
            yield pa.RecordBatch.from_arrays([known.column("doc_id"), start, pa.array(start.to_numpy() + known.column("passages").to_numpy() + PASSAGE - 1)], ["doc_id", "start", "end"])
        batch = batch.filter(batch.column("text").is_valid())
        anchor = batch.column("anchor").to_numpy()
        words = np.cumsum(batch.column("passages").to_numpy() + PASSAGE - 1)
        ends = np.flatnonzero(np.diff(anchor)) + 1  # where an anchor's texts are complete
        if held and len(anchor) and held[-1].column("anchor")[-1].as_py() != anchor[0]:
            ends = np.insert(ends, 0, 0)
        at, done = 0, 0
        for end in ends.tolist():
            if size + (words[end - 1] if end else 0) - done >= INDEX_WORDS:
                yield from _repeats(pa.Table.from_batches([*held, batch.slice(at, end - at)]))
                held, size, at, done = [], 0, end, int(words[end - 1]) if end else 0
        if at < len(anchor):
            held.append(batch.slice(at))
            size += int(words[-1]) - done
    if held:
        yield from _repeats(pa.Table.from_batches(held))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, start, end``: words in passages that also start earlier.

    Earlier means a smaller ``doc_id``, or the same one and an earlier word.
    Spans count words from 0, the end is exclusive; they may overlap.
    """
    docs = documents.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text")
    id_type = dict(docs.dtypes)["doc_id"]
    place = f"anchor long, doc_id {id_type}, start int, passages int"
    runs = docs.mapInArrow(_anchored, f"{place}, places int")
    known = runs.groupBy("anchor").agg(F.sum("places").alias("places")).where("places > 1").select("anchor", (F.col("places") > COMMON).alias("common"))
    shared = runs.drop("places").join(known, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "passages", "common")).alias("runs"))
    packed = docs.mapInArrow(_packed, f"doc_id {id_type}, packed binary")
    texts = packed.join(shared, "doc_id").mapInArrow(_written, f"{place}, text string")
    shards = texts.repartition("anchor").sortWithinPartitions("anchor")
    return shards.mapInArrow(_searched, f"doc_id {id_type}, start long, end long")


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _unpacked(batches):
        rows = []
        for text, spans in zip(part.column("text"), part.column("spans")):
            words = (text.as_py() or "").encode().split()
            n = len(words)
            if spans.is_valid:
                change = np.zeros(n + 1, np.int64)
                for span in spans.as_py():
                    change[span["start"]] += 1
                    change[span["end"]] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:n] == 0)]
            rows.append((n, n - len(words), b" ".join(words)))
        n_words, n_removed, kept = zip(*rows)
        columns = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: every document without repeated passages.

    The words that stay are joined by one space.  What is a repeat is judged on
    the input, not on what is left of it.  Null and empty texts have no words.
    Rows with a null ``doc_id`` are returned whole and repeat nothing; rows
    that share an id are taken for one document.  An empty table gives no
    rows, further columns are left out.
    """
    spans = repeated_spans(documents).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    id_type = dict(documents.dtypes)["doc_id"]
    packed = documents.select("doc_id", "text").mapInArrow(_packed, f"doc_id {id_type}, packed binary")
    return packed.join(spans, "doc_id", "left").mapInArrow(_kept, f"doc_id {id_type}, n_words long, n_removed long, text string")


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What passage de-duplication leaves of every document, as counts and a digest of its text."""
    kept = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

"""Benchmark decontamination: documents that quote benchmark items, edited or not.

Windows of an item's size are embedded by the CGK random walk, which turns
edit distance into Hamming distance, and compared with the item on small
random samples of positions.  Where a sample agrees, the exact edit distance
decides.  Distances count whole words, so a changed word costs one.  Of an
item's embedding just the sampled positions are stored, so an index grows with
its number of words, whatever the longest item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.llm.words import chunks, mix, run_keys, split_words

#: Words of an item that may differ, as a share.
EDITS = 0.2
#: Items with fewer words are found word for word, but say too little to tell a quotation from chance: documents are kept.
MIN_WORDS = 5
#: Random walks, samples from each, and positions in a sample.
WALKS, SAMPLES, POSITIONS = 4, 12, 3
#: Items searched for in one pass over the documents, and their characters.
ITEMS_A_PASS, CHARS_A_PASS = 20_000, 20_000_000
#: Embedded words held in memory at once; a longer window is embedded alone.
EMBEDDED_WORDS = 2_000_000


class ItemIndex:
    """Embedded benchmark items with the word runs that lead to their windows.

    A text within ``k`` edits of an item of ``n`` words shares a run of
    ``(n - k) / (k + 1)`` words with it, so windows are only taken where such a
    run, of four words at most, occurs.
    """

    def __init__(self, ids: list[int], texts: list[str], min_words: int = 1) -> None:
        words = split_words(pa.array(texts, pa.string()), lower=True)
        found = [(i, words.key[s:e]) for i, s, e in zip(ids, words.first[:-1], words.first[1:]) if e - s >= min_words]
        self.ids = np.array([i for i, _ in found], np.int64)
        self.items = [k for _, k in found]
        self.size = np.array([len(k) for k in self.items], np.int64)
        self.edits = (self.size * EDITS).astype(np.int64)
        runs = np.minimum(-(-(self.size - self.edits) // (self.edits + 1)), 4)
        self.runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}
        for n in np.unique(runs).tolist():
            rows = [(k, i, at) for i in np.flatnonzero(runs == n) for at, k in enumerate(run_keys(self.items[i], n))]
            key, item, at = (np.array(c, t) for c, t in zip(zip(*rows), (np.uint64, np.int64, np.int64)))
            order = np.argsort(key, kind="stable")
            seen = np.zeros(1 << 20, bool)
            seen[key & np.uint64((1 << 20) - 1)] = True
            self.runs[n] = key[order], item[order], at[order], seen
        if found:
            start = np.cumsum(self.size) - self.size
            flat = np.concatenate(self.items)
            self.samples = [sample_keys(flat, start, self.size, self.size, walk) for walk in range(WALKS)]

    def windows(self, key: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Rows of text, item and first word for all windows that share a run with an item."""
        out = [np.zeros((0, 3), np.int64)]
        for n, (known, item, at, seen) in self.runs.items():
            runs = run_keys(key, n)
            place = np.flatnonzero(seen[runs & np.uint64((1 << 20) - 1)])
            low, high = np.searchsorted(known, runs[place], "left"), np.searchsorted(known, runs[place], "right")
            count = high - low
            place, which = np.repeat(place, count), np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
            text = np.searchsorted(first, place, "right") - 1
            inside = place + n <= first[text + 1]
            text, which, place = text[inside], which[inside], place[inside]
            out.append(np.stack([text, item[which], np.maximum(place - at[which], first[text])], 1))
        return np.unique(np.concatenate(out), axis=0)


def embed(key: np.ndarray, start: np.ndarray, size: np.ndarray, steps: np.ndarray, walk: int) -> tuple[np.ndarray, np.ndarray]:
    """CGK embeddings of the windows of ``key`` at ``start``, one behind the other, and where each begins.

    At every step a random bit, drawn for the step and the word under the
    cursor, decides whether the cursor moves on; behind the window it reads 0.
    """
    first = np.cumsum(steps) - steps
    out = np.zeros(int(steps.sum()), np.uint64)
    order = np.argsort(-steps, kind="stable")
    cursor, end, place, steps = start[order], (start + size)[order], first[order], steps[order]
    for step in range(int(steps[0]) if len(steps) else 0):
        n = int(np.searchsorted(-steps, -step))  # windows that take this step
        at = cursor[:n]
        word = np.where(at < end[:n], key[np.minimum(at, len(key) - 1)], np.uint64(0))
        out[place[:n] + step] = word
        at += (mix(word ^ np.uint64(walk << 32 | step + 1)) >> np.uint64(63)).astype(np.int64)
    return out, first


def sample_keys(key: np.ndarray, start: np.ndarray, size: np.ndarray, item_size: np.ndarray, walk: int) -> np.ndarray:
    """For every window a key of each sample of its embedding, at the positions drawn for an item of ``item_size`` words."""
    samples = np.random.default_rng(7).random((WALKS, SAMPLES, POSITIONS))[walk]
    steps = 2 * item_size  # the walk passes a word in two steps
    out = np.zeros((len(start), SAMPLES), np.uint64)
    block = np.cumsum(steps) // EMBEDDED_WORDS
    cuts = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
    for low, high in zip(cuts[:-1], cuts[1:]):
        part = slice(low, high)
        embedded, first = embed(key, start[part], size[part], steps[part], walk)
        for k, sample in enumerate(samples):
            at = first[:, None] + (sample * steps[part][:, None]).astype(np.int64)
            for column in embedded[at].T:
                out[part, k] = mix(out[part, k] + column + np.uint64(1))
    return out


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest edits from ``item`` to any part of ``text``, and where that part ends."""
    row = np.zeros(len(text) + 1, np.int64)
    steps = np.arange(len(text) + 1)
    for i, word in enumerate(item.tolist(), 1):
        new = np.concatenate([[i], np.minimum(row[1:] + 1, row[:-1] + (text != word))])
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min()), int(row.argmin())


def _found(index: ItemIndex, texts: pa.Array) -> list[tuple[int, int, int, int]]:
    """Text, item, edits and last word of every item that a text quotes."""
    words = split_words(texts, lower=True)
    text, item, start = index.windows(words.key, words.first).T
    size = np.minimum(index.size[item], words.first[text + 1] - start)
    alike = np.zeros(len(item), bool)
    for walk in range(WALKS) if len(item) else ():
        alike |= (sample_keys(words.key, start, size, index.size[item], walk) == index.samples[walk][item]).any(1)
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for t, i, s in zip(text[alike].tolist(), item[alike].tolist(), start[alike].tolist()):
        if best.get((t, i), (1, 0))[0] == 0:
            continue
        k, first, last = int(index.edits[i]), int(words.first[t]), int(words.first[t + 1])
        low = max(s - k, first)
        edits, end = edit_distance(index.items[i], words.key[low : min(s + len(index.items[i]) + k, last)])
        if edits <= k:
            best[t, i] = min(best.get((t, i), (edits, 1 << 62)), (edits, low + end - first))
    return [(t, int(index.ids[i]), edits, end) for (t, i), (edits, end) in best.items()]


def _indexes(benchmark: DataFrame, min_words: int = 1) -> Iterator[ItemIndex]:
    """Indexes of all items of ``min_words`` or more, ``ITEMS_A_PASS`` or so in each, fewer where they are long."""
    items = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select("item_id", "text").distinct()
    count, chars = items.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).head()
    passes = max(-(-count // ITEMS_A_PASS), -(-chars // CHARS_A_PASS))
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        yield ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows], min_words)


def _searched(index: ItemIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                if rows := _found(index, part.column("text")):
                    columns = list(zip(*rows))
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(columns[0]))] + [pa.array(c, pa.int64()) for c in columns[1:]], ["doc_id", "item_id", "edits", "end_word"])

    return run


def _clean(index: ItemIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                clean = np.ones(len(part), bool)
                clean[[row[0] for row in _found(index, part.column("text"))]] = False
                yield part.filter(pa.array(clean))

    return run


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits, end_word``: benchmark items found in documents.

    An item is found where a part of the text is within ``EDITS`` of its words;
    letter case doesn't count.  ``end_word`` is the number of words up to the
    end of the best place.  Items of up to four words are found word for word.
    Items without words or with a null id are passed over, and null or empty
    texts have no leaks.
    Repeated rows and rows with a null ``doc_id`` are searched each.  Large
    benchmarks take a pass over the documents for every ``ITEMS_A_PASS`` items.
    """
    id_type = dict(documents.dtypes)["doc_id"]
    schema = f"doc_id {id_type}, item_id long, edits long, end_word long"
    found = documents.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark):
        found = found.unionAll(documents.select("doc_id", "text").mapInArrow(_searched(index), schema))
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the rows in which ``find_leaks`` finds an item of ``MIN_WORDS`` words or more; all columns stay."""
    for index in _indexes(benchmark, MIN_WORDS):
        documents = documents.mapInArrow(_clean(index), documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that quotes a benchmark item, so that it can be left out of training."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))

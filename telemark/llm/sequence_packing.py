"""Packing tokenised documents into training sequences of one length.

Documents are tokenised, cut at the window length, and the pieces that are
left over are combined.  Which lengths go together is solved for all pieces
of a length at once: combinations that fill the window are enumerated,
non-negative least squares fits how often each is used to the histogram of
lengths, and what rounding leaves is packed greedily.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemark.llm.words import chunks, split_words, span_keys
from telemark.session import cut_lineage

WINDOW = 1024
END_ID = 0
#: Distinct words whose ids a worker remembers.
REMEMBERED = 500_000
#: White space beyond the six ASCII characters that part words here; a text with any is tokenised whole.
_RARE_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: How the byte-level vocabulary parts a text before pairs are merged.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordTokenizer:
    """Token ids of whole texts, with each distinct word encoded once.

    Byte-level tokenizers never join a word to the white space behind it, so a
    text's ids are those of its words, each with the space before it.  ``path``
    names a ``tokenizers`` file of a byte-level BPE whose ids follow its merges.
    A text that holds one of the file's added tokens is left to ``tokenizers``.
    """

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary, added = content["model"]["vocab"], {t["content"] for t in content.get("added_tokens", [])}
        self.path, self.full = path, None
        self.added = re.compile("|".join(map(re.escape, sorted(added))) or r"(?!)")
        # The file writes each byte as a printable character: printable Latin-1 as itself, the rest from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in added}
        self.tokenizer = tiktoken.Encoding("words", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[int, bytes] = {}

    def _encode_span(self, span: str) -> list[int]:
        if not self.added.search(span):
            return self.tokenizer.encode_ordinary(span)
        if self.full is None:
            from tokenizers import Tokenizer

            self.full = Tokenizer.from_file(self.path)
        return self.full.encode(span, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts on end, and where each text's begin, with the total behind."""
        words = split_words(texts, keys=False)
        bound = np.zeros(len(words.data) + 1, bool)
        bound[words.end] = bound[words.offsets] = True
        bounds = np.flatnonzero(bound)
        data = words.data.tobytes()
        whole = lambda text: _RARE_SPACE.search(text) or self.added.search(text)
        if whole(data.decode("utf-8", "replace")):
            for s, e in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
                if whole(data[s:e].decode("utf-8", "replace")):
                    bounds = np.concatenate([bounds[bounds <= s], bounds[bounds >= e]])
        start, end = bounds[:-1], bounds[1:]
        distinct, place, of = np.unique(span_keys(words.data, start, end), return_index=True, return_inverse=True)
        keys = distinct.tolist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        pieces = [self.known.get(k) for k in keys]
        new = [i for i, piece in enumerate(pieces) if piece is None]
        spans = [data[s:e].decode("utf-8", "replace") for s, e in zip(start[place[new]].tolist(), end[place[new]].tolist())]
        for i, span in zip(new, spans):
            self.known[keys[i]] = pieces[i] = array("I", self._encode_span(span)).tobytes()
        flat = np.frombuffer(b"".join(pieces), np.uint32)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        begin = np.cumsum(sizes) - sizes
        size = sizes[of] if len(of) else np.zeros(0, np.int64)
        total = np.concatenate([[0], np.cumsum(size)])
        ids = flat[np.arange(total[-1]) + np.repeat(begin[of] - total[:-1], size)] if len(of) else flat
        return ids, total[np.searchsorted(bounds, words.offsets)]


def _cut(tokenizer_path: str):
    """Arrow function from documents to pieces of one window at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        for batch in batches:
            for part in chunks(batch):
                ids, first = tokenizer.encode(part.column("text"))
                rows: list[tuple[int, int, int, int, int]] = []
                for i, (s, e) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    own = np.append(ids[s:e], np.uint32(END_ID)).astype("<u4")
                    for at in range(0, len(own), WINDOW):
                        piece = own[at : at + WINDOW]
                        rows.append((i, at, len(piece), zlib.crc32(piece.tobytes()), len(own)))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(columns[0]))] + [pa.array(c, pa.int64()) for c in columns[1:]], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return run


def fillings(depth_steps: int = 24) -> np.ndarray:
    """Combinations of two to four lengths that fill the window, a row each, 0 for none.

    All pairs are listed; of threes and fours those whose further lengths lie on
    a grid of ``depth_steps``, so that every length is in some of each.
    """
    grid = np.unique(np.linspace(8, WINDOW // 2, depth_steps).astype(int))
    rows = [(a, WINDOW - a, 0, 0) for a in range(1, WINDOW // 2 + 1)]
    for a in range(1, WINDOW):
        for i, b in enumerate(grid):
            if a + b < WINDOW:
                rows.append((a, b, WINDOW - a - b, 0))
            rows += [(a, b, c, WINDOW - a - b - c) for c in grid[i::4] if a + b + c < WINDOW]
    return np.unique(np.sort(np.array(rows), 1), axis=0)


def fit_repeats(combinations: np.ndarray, histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative least squares: repeats whose lengths add up to ``histogram``.

    Multiplicative steps keep every count at or above zero.
    """
    used = (combinations > 0).astype(float)
    back = lambda x: (x[combinations] * used).sum(1)
    repeats = np.full(len(combinations), histogram[1:].sum() / used.sum())
    wanted = back(histogram)
    for _ in range(rounds):
        made = np.bincount(combinations.ravel(), (used * repeats[:, None]).ravel(), WINDOW + 1)
        repeats *= wanted / np.maximum(back(made), 1e-12)
    return repeats


def pack_lengths(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """Sequences for ``histogram[length]`` pieces: lists of lengths with their repeats."""
    left = histogram.astype(np.int64).copy()
    packed: list[tuple[list[int], int]] = []

    def use(lengths: list[int], times: int) -> None:
        distinct, each = np.unique(lengths, return_counts=True)
        times = min(times, int((left[distinct] // each).min()))
        if times > 0:
            left[distinct] -= each * times
            packed.append((lengths, times))

    use([WINDOW], int(left[WINDOW]))
    combinations = fillings()
    repeats = fit_repeats(combinations, left.astype(float))
    for i in np.argsort(-repeats, kind="stable"):
        if repeats[i] < 0.5:
            break
        use([int(x) for x in combinations[i] if x], int(round(repeats[i])))
    while left.any():  # the longest piece left, then always the longest that still fits
        lengths, room, spare = [], WINDOW, left.copy()
        while len(fits := np.flatnonzero(spare[: room + 1])):
            lengths.append(int(fits[-1]))
            spare[fits[-1]] -= 1
            room -= int(fits[-1])
        use(lengths, int(left.max()))
    return packed


def _places(packed: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows of length, first rank, first sequence and offset, ordered by the first two."""
    rows, ranks, sequence = [], np.zeros(WINDOW + 1, np.int64), 0
    for lengths, times in packed:
        offset = 0
        for n in lengths:
            rows.append((n, ranks[n], sequence, offset))
            ranks[n] += times
            offset += n
        sequence += times
    rows.sort()
    return np.array(rows, np.int64).reshape(-1, 4)


def _placed(places: np.ndarray):
    """Arrow function that gives a piece its sequence by its length and rank."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = (places[:, 0] << 48) + places[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(order, (length << 48) + rank, "right") - 1
            found = pa.array(places[at, 2] + rank - places[at, 1]), pa.array(places[at, 3])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], [*batch.schema.names[:-1], "sequence_id", "offset"])

    return run


def pack_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per piece of a document and its place in a sequence.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``.  A document's ids end with ``END_ID``; a null or empty text has
    that id alone.  Every row of ``documents`` is packed, repeated ones and
    those with a null id too.  An empty table gives no rows; further columns
    are left out.
    """
    id_type = dict(documents.dtypes)["doc_id"]
    numbers = "start long, length long, ids_crc32 long, doc_tokens long"
    pieces = cut_lineage(documents.select("doc_id", "text").mapInArrow(_cut(tokenizer_path), f"doc_id {id_type}, {numbers}"))
    histogram = np.zeros(WINDOW + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    places = _places(pack_lengths(histogram))
    # Pieces of one length are numbered in parts, so that a frequent length is spread over tasks.
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    dealt = pieces.withColumn("part", part)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    skipped = dealt.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("skipped"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start"))
    ranked = dealt.withColumn("own", own).join(skipped, ["length", "part"])
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return ranked.select(*columns, (F.col("own") - 1 + F.col("skipped")).alias("rank")).mapInArrow(_placed(places), f"doc_id {id_type}, {numbers}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, ready for training.

    The tokenizer lies in the folder that ``TOKENIZER_DIR`` names.
    """
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

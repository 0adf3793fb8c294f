"""Toxicity scores from a learned lexicon that tolerates misspellings.

Words and word stems that mark toxic texts are learned from labelled rows
and stored in a trie.  A Levenshtein automaton is run over the trie, so a
word also matches when one letter is wrong, missing or added.  What is
found is weighed by its context: several hits close together count as
abuse, hits inside quotation marks as quotation.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.llm.words import Words, chunks, split_words
from telemark.operators.models import fit_logistic, with_vector
from telemark.session import cut_lineage

#: Labelled rows of each class that a model is fitted on at most.
SAMPLE_ROWS = 10_000
#: A term must be this many times as frequent in toxic texts, and in this share of them.
LIFT, SUPPORT = 20.0, 0.01
#: Misspellings only count of terms in this share of the toxic texts; rarer terms are too uncertain to stretch them.
SURE = 0.05
#: Words to each side that count as a hit's context.
WINDOW = 10
STEM = (4, 8)
_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»„“”‘’…–—¿¡"
_OPEN, _CLOSE = "\"«„“‘'", "\"»“”’'"


def plain(word: str) -> str:
    """A word in lower case without the signs around it."""
    return word.strip(_EDGES).lower()


class LexiconAutomaton:
    """Terms within one edit of a word, by a trie and a Levenshtein automaton.

    The states are sets of trie nodes with the edits spent so far.  They are
    made when a word first needs them and kept, so most words cost a few
    dictionary look-ups.  Stems match exactly and match all that begins with
    them; terms under five letters and those in ``exact`` don't match misspelled
    words.  ``ordinary`` words match nothing, however near they are.
    """

    def __init__(self, terms: list[str], stems: list[str], ordinary: list[str] = (), exact: list[str] = ()) -> None:
        self.ordinary = set(ordinary)
        self.children: list[dict[str, int]] = [{}]
        self.term: set[int] = set()
        self.stem: set[int] = set()
        for words, ends in ((terms, self.term), (stems, self.stem)):
            for word in words:
                node = 0
                for c in word:
                    if c not in self.children[node]:
                        self.children[node][c] = len(self.children)
                        self.children.append({})
                    node = self.children[node][c]
                ends.add(node)
        self.long = {self._node(t) for t in set(terms) - set(exact) if len(t) >= 5}
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.start = self._state(frozenset([(0, 0)]))

    def _node(self, word: str) -> int:
        node = 0
        for c in word:
            node = self.children[node][c]
        return node

    def _state(self, nodes: frozenset) -> int:
        if nodes not in self.states:
            self.states[nodes] = len(self.sets)
            self.sets.append(nodes)
            self.moves.append({})
        return self.states[nodes]

    def _move(self, state: int, c: str) -> int:
        after = set()
        for node, edits in self.sets[state]:
            child = self.children[node].get(c)
            if child is not None:
                after.add((child, edits))
            if edits == 0:
                after.add((node, 1))
                for other in self.children[node].values():
                    after.add((other, 1))
                    if c in self.children[other]:
                        after.add((self.children[other][c], 1))
        to = self._state(frozenset(after))
        self.moves[state][c] = to
        return to

    def match(self, word: str) -> int:
        """2 for a term or stem, 1 for a term with one edit, 0 for neither."""
        if word in self.ordinary:
            return 0
        state = self.start
        for c in word:
            to = self.moves[state].get(c)
            state = self._move(state, c) if to is None else to
            nodes = self.sets[state]
            if not nodes:
                return 0
            if self.stem and any(e == 0 and n in self.stem for n, e in nodes):
                return 2
        found = 0
        for node, edits in self.sets[state]:
            if edits == 0 and node in self.term:
                return 2
            if node in self.long or edits == 0 and any(x in self.long for x in self.children[node].values()):
                found = 1
        return found


@dataclass(frozen=True)
class ToxicityModel:
    """Learned terms and stems, and the weights of the five context features.

    ``ordinary`` words resemble terms but aren't; ``exact`` terms count only as they are written.
    """

    terms: list[str]
    stems: list[str]
    weights: tuple[float, ...] = ()
    intercept: float = 0.0
    ordinary: tuple[str, ...] = ()
    exact: tuple[str, ...] = ()

    def automaton(self) -> LexiconAutomaton:
        return LexiconAutomaton(self.terms, self.stems, self.ordinary, self.exact)


def _context_features(words: Words, automaton: LexiconAutomaton) -> np.ndarray:
    """Per text: hits, misspelled hits, quoted hits, densest context, share of words."""
    docs = len(words.first) - 1
    _, place, of = np.unique(words.key, return_index=True, return_inverse=True)
    data = words.data.tobytes()
    raw = [data[s:e].decode("utf-8", "replace") for s, e in zip(words.start[place], words.end[place])]
    found = np.array([automaton.match(plain(w)) for w in raw], np.int8)[of] if raw else np.zeros(0, np.int8)
    opens = np.array([w[0] in _OPEN for w in raw], np.int64)[of] if raw else np.zeros(0, np.int64)
    closes = np.array([w.rstrip(".,;:!?")[-1:] in tuple(_CLOSE) for w in raw], np.int64)[of] if raw else np.zeros(0, np.int64)
    hits = np.flatnonzero(found)
    doc = np.searchsorted(words.first, hits, "right") - 1
    low, high = np.maximum(hits - WINDOW, words.first[doc]), np.minimum(hits + WINDOW + 1, words.first[doc + 1])
    total = lambda x: np.concatenate([[0], np.cumsum(x)])
    before, after, near = total(opens), total(closes), total(found)
    quoted = (before[hits + 1] > before[low]) & (after[high] > after[hits])
    exact = found[hits] == 2
    count = lambda chosen: np.bincount(doc[chosen], minlength=docs).astype(float)
    densest = np.zeros(docs)
    np.maximum.at(densest, doc[~quoted], (near[high] - near[low])[~quoted] / 2)
    direct, misspelled = count(exact & ~quoted), count(~exact & ~quoted)
    share = np.minimum((direct + misspelled / 2) / np.maximum(np.diff(words.first), 1) * 100, 10)
    return np.stack([np.log1p(direct), np.log1p(misspelled), np.log1p(count(quoted)), np.minimum(densest, 10), share], 1)


def _with_features(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            for part in chunks(batch):
                features = _context_features(split_words(part.column("text")), automaton)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(list(features), pa.list_(pa.float64()))], ["doc_id", "features"])

    return run


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in chunks(batch)):
        counts = (Counter(), Counter())
        for text, toxic in zip(part.column("text"), part.column("toxic")):
            counts[toxic.as_py()].update({plain(w) for w in (text.as_py() or "").split()})
        words = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *[pa.array([c[w] for w in words], pa.int64()) for c in counts[::-1]]], ["word", "toxic", "clean"])


def _alike(terms: list[str], stems: list[str]):
    """Arrow function that keeps the words that an automaton takes for its terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton(terms, stems)
        for batch in batches:
            yield batch.filter(pa.array([automaton.match(w) > 0 for w in batch.column(0).to_pylist()], pa.bool_()))

    return run


def _lexicon(sample: DataFrame) -> ToxicityModel:
    """A model without weights: words and stems that are typical of the toxic texts in ``sample``."""
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not n.get(1) or not n.get(0):
        return ToxicityModel([], [])
    counts = sample.select("text", "toxic").mapInArrow(_word_counts, "word string, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    words = cut_lineage(counts.where(F.length("word") >= 3))
    sizes = F.sequence(F.lit(STEM[0]), F.least(F.lit(STEM[1]), F.length("word") - 1))
    stems = words.where(F.length("word") > STEM[0]).select(F.explode(F.transform(sizes, lambda k: F.substring("word", F.lit(1), k))).alias("word"), "toxic", "clean")
    stems = stems.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count("*").alias("forms")).where(F.col("forms") >= 5)
    typical = (F.col("toxic") >= max(5, SUPPORT * n[1])) & (F.col("toxic") / n[1] >= LIFT * (F.col("clean") + 0.5) / n[0])
    chosen: list[str] = []
    for row in stems.where(typical).orderBy(F.length("word"), "word").collect():
        if not any(row["word"].startswith(s) for s in chosen):
            chosen.append(row["word"])
    found = words.where(typical).orderBy("word").collect()
    terms = [r["word"] for r in found]
    known = words.where((F.col("clean") > 0) & ~typical).select("word").mapInArrow(_alike(terms, chosen), "word string")
    ordinary = tuple(r["word"] for r in known.orderBy("word").collect())
    return ToxicityModel(terms, chosen, ordinary=ordinary, exact=tuple(r["word"] for r in found if r["toxic"] < SURE * n[1]))


def _with_variants(labelled: DataFrame) -> DataFrame:
    """``features, label`` rows, and for each toxic one what it would be with its hits misspelled or quoted.

    Labelled texts hold too few of either to learn from.  An insult stays one
    when it is misspelled, and a text that only quotes it is not toxic.
    """
    f = F.col("features")
    direct = F.expm1(f[0]) + F.expm1(f[1])
    nothing = F.lit(0.0)
    misspelled = F.array(nothing, F.log1p(direct), f[2], f[3] / 2, f[4] / 2)
    quoted = F.array(nothing, nothing, F.log1p(direct + F.expm1(f[2])), nothing, nothing)
    case = lambda features, label: F.struct(features.alias("features"), F.lit(label).alias("label"))
    cases = F.when((F.col("label") == 1) & (direct > 0), F.array(case(f, 1.0), case(misspelled, 1.0), case(quoted, 0.0))).otherwise(F.array(F.struct("features", "label")))
    return labelled.select(F.explode(cases).alias("case")).select("case.*")


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn terms, stems and feature weights from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``; rows with nulls there are passed
    over, and of several labels for a document the highest counts.  At most
    ``SAMPLE_ROWS`` rows of each class are used, chosen by a hash of their id.
    Without labelled rows of both classes the model finds nothing toxic.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id"), "doc_id"
    drawn = known.where("toxic = 1").orderBy(*order).limit(SAMPLE_ROWS).unionAll(known.where("toxic = 0").orderBy(*order).limit(SAMPLE_ROWS))
    sample = cut_lineage(documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").dropDuplicates(["text"]))
    model = _lexicon(sample)
    if not model.terms and not model.stems:
        return replace(model, weights=(0.0,) * 5, intercept=-5.0)
    features = sample.select("doc_id", "text").mapInArrow(_with_features(model), f"doc_id {dict(sample.dtypes)['doc_id']}, features array<double>")
    labelled = features.join(sample.select("doc_id", F.col("toxic").cast("double").alias("label")), "doc_id")
    fitted = fit_logistic(with_vector(_with_variants(labelled)), max_iter=50, reg_param=0.001)
    return replace(model, weights=tuple(fitted.coefficients), intercept=fitted.intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``documents``, from 0 to 1.

    The whole text is read and nothing else.  A null or empty text gets the
    score of a text without hits.  Repeated rows and null ids are scored each;
    an empty table gives no rows and further columns are left out.
    """
    features = documents.select("doc_id", "text").mapInArrow(_with_features(model), f"doc_id {dict(documents.dtypes)['doc_id']}, features array<double>")
    margin = sum((F.col("features")[i] * w for i, w in enumerate(model.weights)), F.lit(model.intercept))
    return features.select("doc_id", (1 / (1 + F.exp(-margin))).alias("score"))


def without_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``documents`` without the rows whose text scores ``threshold`` or more; all columns stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            for part in chunks(batch):
                margin = _context_features(split_words(part.column("text")), automaton) @ np.array(model.weights) + model.intercept
                yield part.filter(pa.array(1 / (1 + np.exp(-margin)) < threshold))

    return documents.mapInArrow(run, documents.schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from the fit to test it: a fifth, by checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model fitted on four fifths of the labels.

    Returns ``doc_id, held_out, score, predicted``; the held-out fifth measures
    how well the scores hold for unseen texts.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scores = score_toxicity(documents, fit_toxicity(documents, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""The stages of the corpus pipeline on odd tables, and operators on odd inputs.

All texts, credentials and pages here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from telemark.llm import nearest_vectors, page_text, secret_scan, toxicity

LONG = " ".join(f"word{i}" for i in range(60))
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"
ROWS = [
    (5, LONG, "a"), (5, LONG, "a"), (7, LONG + " more", "b"), (7, "another text that nobody else has written down so far", "c"), (None, LONG, "d"),
    (None, "the text of a row without an id", "e"), (8, None, "f"), (9, "", "g"), (9, "", "g"), (10, "short", "h"), (3, "short", "i"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), r) for i, t, r in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, 1, 0), (None, None, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(f"item{i}" for i in range(20))), (None, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_one_row_of_each_class_stays(spark, docs, tables):
    kept = corpus_pipeline.keep_one_of_each(spark, docs, tables)
    assert kept.columns == docs.columns
    assert sorted(r.row for r in kept.collect()) == ["a", "c", "e", "f", "g", "g", "i"]


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_columns_and_take_empty_tables(spark, docs, tables, stage):
    assert stage(spark, docs.where("false"), tables).count() == 0
    kept = stage(spark, docs, tables)
    assert kept.columns == docs.columns
    if stage is not corpus_pipeline.keep_one_of_each:
        assert Counter(map(tuple, kept.collect())) == Counter(map(tuple, docs.collect()))


def test_packing_takes_every_row(spark, docs, tables):
    assert "TOKENIZER_DIR" in os.environ
    packed = corpus_pipeline.pack_sequences(spark, docs.where("doc_id is not null").dropDuplicates(["doc_id"]), tables)
    assert {r.doc_id for r in packed.collect()} == {3, 5, 7, 8, 9, 10}


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """The spans that the patterns find, by plain regular expressions."""
    found = [(m.start(), m.end(), 0) for m in re.finditer(secret_scan.ASSIGN, text) if len(m[1]) >= 6]
    found += [(m.start(), m.end(), 1) for m in re.finditer(secret_scan.ACCESS, text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), m.end(), 2) for m in re.finditer(secret_scan.HEX, text)], key=lambda s: (s[0], s[2]))


def test_text_with_20_000_secrets(spark):
    digests = [hashlib.sha256(str(i).encode()) for i in range(20_000)]
    forms = [lambda d: d.hexdigest(), lambda d: "token=" + d.hexdigest()[:30], lambda d: "AKIA" + d.hexdigest().upper()[:16], lambda d: base64.b64encode(d.digest()).decode()[:40], lambda d: "ü"]
    text = " ".join(forms[i % 5](d) for i, d in enumerate(digests))
    model = secret_scan.fit_character_models(secret_scan.labelled_samples(spark))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = [tuple(s) for s in secret_scan.scan_secrets(docs, model).head().secrets]
    want = plain_spans(text)
    assert [s for s in spans if s[2] < 3] == want and sum(s[2] == 3 for s in spans) > 3800
    masked, end = [], 0
    for start, stop, _ in spans:
        if start >= end:
            masked += [text[end:start], "[SECRET]"]
        end = max(end, stop)
    assert secret_scan.mask_secrets(docs, model).head().text == "".join(masked) + text[end:]


def test_ordinary_names_are_no_secrets(spark):
    names = [
        "/articles/2024/05/new-harbour-opens/", "/usr/local/lib/python3/site-packages/numpy", "123e4567-e89b-12d3-a456-426614174000", "f47ac10b-58cc-4372-a567-0e02b2c3d479",
        "MIL-STD-1553-DATA-BUS-TESTER", "MAX_SESSION_LENGTH_IN_2_DAYS", "getUserSessionById2Factor", "release-notes-for-version-2-of-the-app",
    ]
    model = secret_scan.fit_character_models(secret_scan.labelled_samples(spark))
    found = secret_scan.scan_secrets(spark.createDataFrame([(1, n) for n in names], "doc_id long, text string"), model).collect()
    assert [r.text for r in found if r.secrets] == []


def test_misspelled_and_quoted_insults(spark):
    clean = [f"you and the {a} {b} on the {c} are always a joy to be with" for a in ("boat", "clown", "train") for b in ("ride", "trip") for c in ("river", "hill", "coast", "lake")]
    toxic = [f"you are a {a} {b} and always will be" for a in ("stupid", "worthless") for b in ("moron", "idiot") for _ in range(1)] * 3
    texts = clean + [t + f" {i}" for i, t in enumerate(toxic)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= len(clean))) for i in range(len(texts))], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    cases = ["you are a joy", "you stupid idiot", "you stupd idoit", "you idiiot", "he said \"idiot\" once", "you idiot"]
    scores = [r.score for r in toxicity.score_toxicity(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string"), model).orderBy("doc_id").collect()]
    fine, direct, _, misspelled, quoted, one = scores
    assert fine < 0.5 < direct and fine < misspelled and quoted < one and direct >= one


def test_automaton_equals_edit_distance():
    draw = np.random.default_rng(8)
    make = lambda low, high: "".join(draw.choice(list("abc"), draw.integers(low, high)))
    terms = sorted({make(3, 8) for _ in range(12)})
    automaton = toxicity.LexiconAutomaton(terms, [])

    def near(a: str, b: str) -> bool:
        """Whether one wrong, missing or added letter parts two words."""
        i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a[i + 1 :] == b[i + 1 :] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i:]

    for _ in range(2000):
        word = make(1, 9)
        assert automaton.match(word) == (2 if word in terms else int(any(len(t) >= 5 and near(word, t) for t in terms)))


@pytest.mark.parametrize("n", range(1, 11))
def test_all_vectors_are_found_in_a_small_table(spark, n):
    x = np.random.default_rng(n).normal(size=(n, 8)).astype(np.float32).astype(float)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = {(r.query_id, r["rank"]): r.vec_id for r in nearest_vectors.nearest(vectors, vectors).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T
    want = {(q, k + 1): int(i) for q in range(n) for k, i in enumerate([i for i in np.argsort(-near[q]) if i != q][:5])}
    assert got == want


TIDE = "the tide comes in over the flat sand and leaves again before the boats can turn around in the narrow channel by the old pier"


@pytest.fixture(scope="module")
def block_tree(spark):
    return page_text.BlockTree(page_text.fit_block_tree(spark))


@pytest.mark.parametrize("page, text", [
    ("<article><p>L</p><p hidden>secret</p><div style='display: none'>x</div></article>", "L"),
    ("<article><h1>T</h1><p>L</p><p>Short end.</p></article>", "T\nL\nShort end."),
    ("<article><p>L</p><div class=ad>Ad</div><p>L</p></article>", "L\nL"),
    ("<article><p>L</p><p class='advert'>Buy our shoes now<p title='hidden'>End.</article>", "L\nEnd."),
    ("<article><section class=related-work><p>L</p></section><ul><li>one<li class=promo>two<li>three</ul></article>", "L\none\nthree"),
    ("<article><table><tr class=ad><td>x<td>y</tr><tr><td>z</table></article>", "z"),
    ("<article><p>Only this.</article>", "Only this."),
    ("<nav><a href=/>Home</a></nav><main><p>L</p></main><footer>F</footer>", "L"),
    ("<body><div><a href=/>Home</a></div><p>L</p></body>", "L"),
])
def test_whole_articles(block_tree, page, text):
    assert page_text.article(page.replace("L", TIDE), block_tree) == text.replace("L", TIDE)

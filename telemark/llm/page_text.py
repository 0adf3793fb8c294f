"""Main text of web pages, from flat text blocks and a decision tree.

A page is cut into blocks at its block-level tags.  Each block is described
by its word count and link density, those of its neighbours, and the kind of
part it stands in; a decision tree fitted on a small labelled table tells
text from menus, notices, adverts and the like.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from telemark.operators.models import TreeNode, fit_tree, tree_nodes, with_vector

FEATURES = ("part", "words", "links", "words_before", "links_before", "words_after", "links_after")

#: Labelled pages, one a line.  Each block is its part, words, link density, and 1 for text of the article.
#: part: -1 in a menu, header, footer, sidebar, form or the like, 1 in an article, 0 elsewhere.
LABELLED_PAGES = """
-1 4 1.0 0, -1 2 1.0 0, -1 12 0.1 0, 1 9 0.0 1, 1 75 0.0 1, 1 3 0.0 1, 1 40 0.2 1, 1 14 1.0 1, 1 60 0.0 1, -1 8 0.0 0, -1 33 0.6 0, -1 5 0.0 0
-1 60 0.0 0, -1 90 0.2 0, 1 1 0.0 1, 1 120 0.0 1, 1 2 1.0 1, 1 33 0.0 1, 1 5 0.0 1, 1 4 0.0 1, 1 6 0.0 1, -1 25 0.0 0, -1 70 0.0 0, -1 3 1.0 0
-1 1 0.0 0, 1 7 0.0 1, 1 3 0.0 1, 1 2 0.0 1, 1 22 0.0 1, -1 9 0.5 0, -1 45 0.0 0, -1 30 0.0 0, -1 18 0.0 0
0 1 1.0 0, 0 2 1.0 0, 0 1 1.0 0, 0 7 0.0 1, 0 45 0.0 1, 0 12 0.0 1, 0 60 0.1 1, 0 4 0.0 1, 0 38 0.0 1, 0 9 0.0 1, 0 52 0.0 1, 0 3 1.0 0, 0 4 1.0 0, 0 6 0.0 0
0 3 0.0 0, 0 2 1.0 0, 0 3 1.0 0, 0 9 0.0 1, 0 28 0.0 1, 0 6 0.0 1, 0 8 0.0 1, 0 5 0.0 1, 0 33 0.0 1, 0 8 0.9 0, 0 7 1.0 0, 0 9 1.0 0, 0 11 0.0 0
0 4 1.0 0, 0 5 1.0 0, 0 5 0.0 1, 0 85 0.0 1, 0 2 0.0 1, 0 70 0.1 1, 0 14 0.1 1, 0 24 0.0 1, 0 22 0.9 0, 0 35 0.8 0, 0 40 0.7 0, 0 28 0.9 0, 0 3 0.0 0
0 2 0.0 0, 0 3 0.0 0, 0 1 0.0 0, 0 2 1.0 0, 0 6 1.0 0, 0 11 0.0 1, 0 110 0.2 1, 0 16 0.0 1, 0 19 0.0 1, 0 30 0.0 1, 0 6 0.5 0, 0 3 1.0 0, 0 8 0.8 0
0 1 1.0 0, 0 6 0.0 0, 0 2 1.0 0, 0 8 0.0 0, 0 4 1.0 0, 0 3 0.0 1, 0 50 0.0 1, 0 7 0.0 1, 0 66 0.1 1, 0 10 0.0 1, 0 5 1.0 0, 0 12 0.0 0, 0 2 1.0 0, 0 9 0.0 0
0 3 1.0 0, 0 14 0.0 0, 0 5 1.0 0, 0 10 0.0 0, 0 3 1.0 0, 0 8 0.0 1, 0 26 0.0 1, 0 13 0.0 1, 0 21 0.0 1, 0 11 0.2 1, 0 95 0.0 1, 0 12 1.0 0, 0 15 1.0 0, 0 4 0.0 0, 0 2 0.0 0, 0 3 0.0 0
0 4 1.0 0, 0 6 0.0 1, 0 44 0.0 1, 0 12 0.0 1, 0 2 0.0 1, 0 58 0.0 1, 0 15 0.0 1, 0 3 0.0 1, 0 31 0.0 1, 0 9 0.0 1, 0 1 0.0 1, 0 63 0.0 1, 0 6 1.0 0, 0 2 0.0 0
0 2 1.0 0, 0 3 1.0 0, 0 4 0.0 1, 0 37 0.0 1, 0 3 0.0 1, 0 2 0.0 1, 0 5 0.0 1, 0 3 0.0 1, 0 42 0.1 1, 0 17 0.0 1, 0 8 0.0 1, 0 2 0.0 1, 0 29 0.0 1, 0 11 0.0 1, 0 2 1.0 0, 0 1 1.0 0, 0 4 0.0 0
0 1 0.0 0, 0 2 1.0 0, 0 3 0.0 0, 0 1 1.0 0, 0 9 0.0 1, 0 72 0.0 1, 0 13 0.0 1, 0 1 0.0 1, 0 2 0.0 1, 0 48 0.0 1, 0 3 0.0 0, 0 4 1.0 0, 0 5 1.0 0, 0 3 0.0 0, 0 2 1.0 0, 0 8 0.0 0
0 3 1.0 0, 0 1 0.0 1, 0 3 0.0 1, 0 40 0.0 1, 0 2 0.0 1, 0 2 0.0 1, 0 4 0.0 1, 0 1 0.0 1, 0 3 0.0 1, 0 35 0.0 1, 0 5 1.0 0, 0 4 0.0 0, 0 3 0.0 0
0 64 0.0 1
0 3 1.0 0, 0 57 0.0 1, 0 4 1.0 0
0 2 1.0 0, 0 6 0.0 1, 0 40 0.0 1, 0 25 0.0 1
0 4 1.0 0, 0 31 0.0 1, 0 2 1.0 0, 0 24 0.0 1, 0 3 1.0 0, 0 7 0.0 0
0 5 1.0 0, 0 90 0.1 1
0 4 0.0 1, 0 45 0.0 1, 0 4 0.0 1, 0 3 1.0 0, 0 5 0.0 0, 0 2 1.0 0
0 8 0.0 1, 0 39 0.0 1, 0 6 0.0 1, 0 5 1.0 0, 0 4 0.0 0, 0 6 1.0 0
0 80 0.0 1, 0 5 0.0 1, 0 36 0.0 1, 0 18 0.7 0, 0 25 0.6 0, 0 7 0.0 0
1 25 0.0 1
1 2 0.0 1
1 1 0.0 1, 1 25 0.0 1, 1 2 0.0 1
1 30 0.0 1, 1 3 0.0 1
1 3 0.0 1, 1 4 0.0 1, 1 6 0.0 1
1 5 0.0 1, 1 28 0.5 1, 1 3 1.0 1
1 4 1.0 1, 1 26 0.0 1, 1 27 0.0 1
1 2 0.0 1, 1 1 1.0 1, 1 1 1.0 1, 1 3 0.0 1
1 8 0.9 1, 1 12 0.7 1, 1 40 0.3 1
1 1 0.0 1, 1 1 0.0 1
1 60 0.0 1, 1 6 1.0 1, 1 5 1.0 1, 1 2 1.0 1
"""

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([A-Za-z][^\s/>]*)([^>]*)(?:>|\Z)""", re.S
)
_CUE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NOT_TEXT = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|nav\w*|newsletter|notice|popup|promo\w*|related(?![_-]works?)|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.I,
)
#: Names that tell how a page is laid out around a part, not what the part is.
_LAYOUT = re.compile(r"(?<!\S)(?:(?:no|has|have|with|without|hide|show|is)[_-]\S+|\S+[_-](?:fixed|sticky|open|closed|hidden|visible|enabled|disabled|active))(?!\S)", re.I)
_QUOTED = re.compile(r"""=\s*(?:"[^"]*"|'[^']*')""")
_UNSEEN = re.compile(r"(?<!\S)hidden(?=[\s=/]|\Z)", re.I)
_NO_DISPLAY = re.compile(r"""\bstyle\s*=\s*["'][^"']*display\s*:\s*none""", re.I)
_COMMENT = re.compile(r"(?<!\S)comment", re.I)
_HIDDEN = set("script style noscript template svg math iframe object canvas select textarea button head title audio video".split())
_HEAD = set("base link meta noscript script style template title".split())
_RAW = set("script style textarea title".split())
_OUTER = set("nav footer aside form menu dialog".split())
_TEXT_PART = {"article", "main"}
_SINGLE = set("p li dt dd tr td th option".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())


def _unseen(attributes: str) -> bool:
    """Whether a tag's attributes keep it from being shown."""
    return bool("hidden" in attributes.lower() and _UNSEEN.search(_QUOTED.sub("=", attributes)) or _NO_DISPLAY.search(attributes))


def text_blocks(page: str) -> list[tuple[str, int, int, int]]:
    """A page's visible blocks in order: text, part, words, words in links.

    Comments, scripts, styles and the like are left out, references decoded
    and white space made single.  Missing end tags are tolerated: an end tag
    closes all that was opened since its start tag, one without is ignored.
    The head ends where anything begins that can't stand in it.  What isn't
    shown belongs to an outer part, and so does a paragraph, list item or cell
    whose own class calls it one.  An article
    counts as text inside a part that only its class calls something else,
    unless that part follows another article, as comments do.
    """
    blocks: list[tuple[str, int, int, int]] = []
    open_tags: list[tuple[str, int, bool]] = []
    pieces: list[str] = []
    linked = part = hidden = at = 0
    in_link = named = seen = False  # named: a class alone makes this an outer part
    outer = ""  # the paragraph, item or cell that is an outer part by itself

    def end_head() -> None:
        nonlocal hidden
        if open_tags and open_tags[-1][0] == "head":
            open_tags.pop()
            hidden -= 1

    def end_block() -> None:
        nonlocal linked
        words = html.unescape("".join(pieces)).split()
        if words:
            blocks.append((" ".join(words), -1 if outer else part, len(words), min(linked, len(words))))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if hidden and text.strip():
            end_head()
        if text and not hidden:
            pieces.append(text)
            linked += in_link * len(text.split())

    while found := _TAG.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        name = (found[2] or found[5] or "").lower()
        if not name:
            continue
        closing = bool(found[1] or found[4])
        if not closing and name not in _HEAD:
            end_head()
        if name == "a":
            in_link = not closing
        elif name == "br":
            add(" ")
        if name in _INLINE:
            continue
        end_block()
        if closing or name not in _SINGLE:
            outer = "" if name == outer or closing and name not in _SINGLE else outer
        if closing:
            if any(tag == name for tag, *_ in open_tags):
                while True:
                    tag, part, named = open_tags.pop()
                    hidden -= tag in _HIDDEN
                    if tag == name:
                        break
        elif name not in _VOID:
            in_link = False
            attributes = found[3] or found[6] or ""
            cue = _LAYOUT.sub("", " ".join("".join(x) for x in _CUE.findall(attributes)))
            if name in _SINGLE:  # their end tags are often left out, so they only speak for themselves
                if not outer or outer == name:
                    outer = name if _NOT_TEXT.search(cue) or _unseen(attributes) else ""
                continue
            open_tags.append((name, part, named))
            hidden += name in _HIDDEN
            if _unseen(attributes):
                part, named = -1, False
            elif name in _OUTER or name == "header" and part < 1:
                part, named = -1, False
            elif name in _TEXT_PART:
                if part == 0 or named and not _COMMENT.search(cue):
                    part, named = 1, False
                seen |= name == "article" and part == 1
            elif name not in ("html", "body") and _NOT_TEXT.search(cue):
                part, named = -1, not seen and (named or part >= 0)
            if name in _RAW:
                end = re.compile(f"</{name}", re.I).search(page, at)
                at = end.start() if end else len(page)
    add(page[at:])
    end_block()
    return blocks


def _features(blocks: list[tuple[float, float, float]]) -> list[tuple[float, ...]]:
    """The values of ``FEATURES`` for a page's blocks, given as part, words and link density.

    Blocks of outer parts are nobody's neighbours but each other's.
    """
    out: list[tuple[float, ...]] = [()] * len(blocks)
    for outer in (True, False):
        places = [i for i, (part, _, _) in enumerate(blocks) if (part < 0) == outer]
        around = [(0.0, 0.0), *((blocks[i][1], blocks[i][2]) for i in places), (0.0, 0.0)]
        for n, i in enumerate(places):
            out[i] = (float(blocks[i][0]), *around[n + 1], *around[n], *around[n + 2])
    return out


def fit_block_tree(spark: SparkSession, labelled: str = LABELLED_PAGES) -> list[TreeNode]:
    """The decision tree of a table of labelled pages, one page a line.

    Each page counts twice: as it is, and with all its parts marked by tags.
    """
    rows = []
    for line in labelled.strip().splitlines():
        blocks = [[float(x) for x in block.split()] for block in line.split(",")]
        for parts in ([b[0] for b in blocks], [2 * b[3] - 1 for b in blocks]):
            rows += [(list(f), b[3]) for f, b in zip(_features([(part, *b[1:3]) for part, b in zip(parts, blocks)]), blocks)]
    table = spark.createDataFrame(rows, "features array<double>, label double")
    return tree_nodes(fit_tree(with_vector(table), max_depth=7))


class BlockTree:
    """A fitted tree, laid out to judge one block after the other."""

    def __init__(self, nodes: list[TreeNode]) -> None:
        children = {(n.parent_id, n.side): n.node_id for n in nodes}
        self.steps = {n.node_id: (n.feature, n.threshold, children[n.node_id, "left"], children[n.node_id, "right"]) for n in nodes if not n.is_leaf}
        self.text = {n.node_id for n in nodes if n.is_leaf and n.prediction == 1.0}

    def is_text(self, features: tuple[float, ...]) -> bool:
        node = 0
        while node in self.steps:
            feature, threshold, left, right = self.steps[node]
            node = left if features[feature] <= threshold else right
        return node in self.text


def article(page: str | None, tree: BlockTree) -> str:
    """The text blocks of a page that the tree takes for its article, a line each."""
    blocks = text_blocks(page or "")
    features = _features([(part, float(words), linked / words) for _, part, words, linked in blocks])
    return "\n".join(b[0] for b, f in zip(blocks, features) if tree.is_text(f))


def extract_articles(pages: DataFrame, nodes: list[TreeNode]) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages``.

    A null, empty or textless page has an empty text.  Each row is handled
    alone, so nulls in other columns and repeated rows stay as they are; an
    empty table gives no rows and further columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = BlockTree(nodes)
        for batch in batches:
            texts = [article(x.as_py(), tree) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    table = pages.select("page_id", "url", "html")
    return table.mapInArrow(run, f"page_id {table.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, the raw material of a web corpus."""
    return extract_articles(spark.read.parquet(f"{tables_dir}/pages.parquet"), fit_block_tree(spark))

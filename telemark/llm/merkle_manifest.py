"""A Merkle tree over the documents of a dataset, with an inclusion proof for each.

Documents are leaves, ordered by id within their source.  Every run of sixteen
nodes becomes a node one level up, until one is left for each source; these
form a tree of their own up to the root of the dataset.

Nodes are labelled with the interval of leaf ranks that they cover.  A node's
parent is the one whose interval contains its own, and the siblings are what
is left of the parent's interval.  Both are found by joins on the part of the
rank that all leaves below a parent share, so no source is gathered in one
place, however large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.operators.ranking import running_totals
from telemark.session import cut_lineage

#: Nodes that form a run, and so the children of a node.
FANOUT = 16
#: The fields of a document that its leaf covers, in order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF_TYPE = "array<struct<left:string,right:string>>"


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 of fields that can't run into each other: ``-`` if null, else size in bytes, ``:`` and value."""
    parts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p), F.lit("-")) for p in parts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest leads to with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of ``proof``, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _runs(leaves: DataFrame) -> list[DataFrame]:
    """For every level, its nodes in runs: ``tree, low, high, children, alone``.

    ``alone`` marks a run of the single node that is left of a tree.
    """
    nodes, width, levels = leaves.select("tree", "low", (F.col("low") + 1).alias("high"), "digest"), 1, []
    while True:
        width *= FANOUT
        runs = nodes.groupBy("tree", F.floor(F.col("low") / width).alias("bucket")).agg(F.array_sort(F.collect_list(F.struct("low", "high", "digest"))).alias("children"))
        low, high = F.col("children")[0]["low"], F.element_at("children", -1)["high"]
        levels.append(cut_lineage(runs.select("tree", low.alias("low"), high.alias("high"), "children", ((low == 0) & (F.size("children") == 1)).alias("alone"))))
        nodes = levels[-1].where("not alone").select("tree", "low", "high", F.sha2(F.array_join("children.digest", ""), 256).alias("digest"))
        if nodes.isEmpty():
            return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """``tree, digest`` of the node that is left of every tree."""
    tops = levels[0].where("alone")
    for runs in levels[1:]:
        tops = tops.unionAll(runs.where("alone"))
    return tops.select("tree", F.col("children")[0]["digest"].alias("digest"))


def _attach(nodes: DataFrame, parents: DataFrame, width: int, carried: list[str]) -> DataFrame:
    """``nodes`` with the proof that their parents lead to, and the parents' ``carried`` columns.

    ``width`` is the number of leaves under a full parent: nodes and parents
    meet in the bucket of that width, and the parent's interval contains the
    node's.
    """
    above = parents.select(
        F.col("tree").alias("_tree"), F.floor(F.col("low") / width).alias("_bucket"), F.col("low").alias("_low"), F.col("high").alias("_high"),
        F.col("children").alias("_siblings"), F.col("alone").alias("_alone"), F.col("proof").alias("_proof"), *carried,
    )
    contained = (F.col("_low") <= F.col("low")) & (F.col("high") <= F.col("_high"))
    joined = nodes.join(above, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("low") / width) == F.col("_bucket")) & contained)
    left = F.array_join(F.filter("_siblings", lambda s: s["high"] <= F.col("low"))["digest"], "")
    right = F.array_join(F.filter("_siblings", lambda s: s["low"] >= F.col("high"))["digest"], "")
    proof = F.when(F.col("_alone"), F.col("_proof")).otherwise(F.concat(F.array(F.struct(left.alias("left"), right.alias("right"))), F.col("_proof")))
    return joined.select(*nodes.columns, proof.cast(PROOF_TYPE).alias("proof"), *carried)


def _prove(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, carried: list[str]) -> DataFrame:
    """``leaves`` with their proofs, from the proofs of the ``tops`` downwards."""
    above = None
    for level in range(len(levels) - 1, -1, -1):
        # Runs of one node take over what is known of their tree; there is one for each tree.
        found = levels[level].where("alone").join(tops, "tree").select(*levels[level].columns, "proof", *carried)
        if above is not None:
            found = found.unionByName(_attach(levels[level].where("not alone"), above, FANOUT ** (level + 2), carried))
        above = found
    return _attach(leaves.withColumn("high", F.col("low") + 1), above, FANOUT, carried)


def inclusion_proofs(documents: DataFrame, carried: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof`` and the ``carried`` columns for every row of ``documents``.

    ``proof`` lists, from the leaf up to the root, the digests of the other
    nodes of each run, joined to the left and right of the own one.  Nulls
    are part of the digests; rows without a source form a source of their own,
    which comes first, and rows without an id come first in their source.
    Repeated rows are leaves of their own.  An empty table gives no rows, and
    further columns don't count.
    """
    carried = carried or {}
    # A null source sorts before the empty one.
    tree = F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit(""))
    leaves = cut_lineage(documents.select(tree.alias("tree"), "doc_id", leaf_digest(*FIELDS).alias("digest"), *[c.alias(f"carried_{n}") for n, c in carried.items()]))
    leaves = running_totals(leaves, ["tree"], ["doc_id", "digest"], {"low": F.lit(1)}).withColumn("low", F.col("low") - 1)
    levels = _runs(leaves)

    subroots = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest")
    subroots = cut_lineage(running_totals(subroots, ["tree"], ["source_tree"], {"low": F.lit(1)}).withColumn("low", F.col("low") - 1))
    upper = _runs(subroots)
    root = _tops(upper).select("tree", F.col("digest").alias("root"), F.array().cast(PROOF_TYPE).alias("proof"))
    sources = _prove(subroots, upper, root, ["root"]).select(F.col("source_tree").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")

    proved = _prove(leaves, levels, cut_lineage(sources), ["subroot", "root"])
    return proved.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", *[F.col(f"carried_{n}").alias(n) for n in carried])


def verify_received(documents: DataFrame, received: str = "received_text") -> DataFrame:
    """Check the text that arrived for each document against the manifest of the originals.

    The tree is built on the documents as they are.  ``folded_root`` is where
    the row with the text of column ``received`` leads with the original
    siblings, and ``verified`` tells whether that is the root.
    """
    arrived = leaf_digest(*[F.col(received) if f == "text" else f for f in FIELDS])
    proofs = inclusion_proofs(documents, {"arrived": arrived})
    checked = proofs.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), folded(F.col("arrived"), F.col("proof")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))

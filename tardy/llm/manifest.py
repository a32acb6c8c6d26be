"""A manifest of a document collection: one Merkle tree per source, and one over the sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardy.llm.store import stored

#: Children of a node.
FANOUT = 16

PROOF = "array<struct<left:string,right:string>>"


def digest(*values: Column) -> Column:
    """Hex SHA-256 of the values, each as its UTF-8 byte count, ``:`` and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def document_digest(text: Column | None = None) -> Column:
    """The digest of a row of documents, or of that row with another ``text``."""
    return digest(*map(F.col, ["doc_id", "source", "lang", "n_chars"]), F.col("text") if text is None else text)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, from 0 along ``order`` in each tree, and ``n``, the nodes of the tree.

    Rows are dealt by ranges of tree and order, so a tree that holds most of
    them is numbered by many tasks; only the ranges' sizes are added up.
    """
    ranged = stored(nodes.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()))
    tree = Window.partitionBy("tree")
    sizes = ranged.groupBy("tree", "range").agg(F.count("*").alias("size")).select(
        "tree",
        "range",
        F.coalesce(F.sum("size").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("ahead"),
        F.sum("size").over(tree).alias("n"),
    )
    inside = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order))
    return ranged.withColumn("place", inside - 1).join(sizes, ["tree", "range"]).withColumn("place", F.col("ahead") + F.col("place")).drop("range", "ahead")


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees over ``tree, place, n, node, item``, lowest first, and each tree's top.

    A level has one row per parent: its children are spread over ``FANOUT``
    columns, and the parent's node is the digest of these columns one after
    another. A tree with a single node left keeps it up to the highest level.
    """
    levels, most = [], nodes.agg(F.max("n")).first()[0] or 1
    slots = [F.col(f"slot{k}") for k in range(FANOUT)]
    while not levels or most > 1:
        child = F.struct("node", "item") if not levels else F.struct("node")
        spread = [F.first(F.when(F.col("place") % FANOUT == k, child), ignorenulls=True).alias(f"slot{k}") for k in range(FANOUT)]
        levels.append(stored(nodes.groupBy("tree", "n", F.floor(F.col("place") / FANOUT).alias("place")).agg(*spread)))
        together = F.sha2(F.concat_ws("", *(s["node"] for s in slots)), 256)
        node = F.when(F.col("n") == 1, slots[0]["node"]).otherwise(together)
        nodes = levels[-1].select("tree", "place", F.ceil(F.col("n") / FANOUT).alias("n"), node.alias("node"))
        most = -(-most // FANOUT)
    return levels, nodes.select("tree", "node")


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``item``, ``node`` and ``proof`` of every lowest node, with the further columns of its tree's row in ``tops``.

    ``tops`` has ``tree`` and the ``proof`` of the tree's top. A child's siblings
    are its parent's columns without its own; they precede the parent's proof.
    """
    above = tops.withColumn("place", F.lit(0).cast("long"))
    further = [c for c in tops.columns if c not in ("tree", "proof")]
    slots = [F.col(f"slot{k}") for k in range(FANOUT)]
    nodes = [s["node"] for s in slots]
    for level in reversed(levels):
        kept = ["node", "item"] if level is levels[0] else []
        children = [
            F.struct(
                (F.col("place") * FANOUT + k).alias("child"),
                F.concat_ws("", *nodes[:k]).alias("left"),
                F.concat_ws("", *nodes[k + 1 :]).alias("right"),
                slot.isNotNull().alias("there"),
                *(slot[c].alias(c) for c in kept),
            )
            for k, slot in enumerate(slots)
        ]
        below = level.join(above, ["tree", "place"]).select("tree", "n", "proof", *further, F.inline(F.array(*children))).where("there")
        own = F.when(F.col("n") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast(PROOF))
        above = below.select("tree", F.col("child").alias("place"), *further, *kept, F.concat(own, "proof").alias("proof"))
    return above.drop("tree", "place")


def manifest(docs: DataFrame, **more: Column) -> DataFrame:
    """Digests that fix a document collection, and for each document the proof that it belongs to it.

    A document's leaf is the digest of its ``doc_id, source, lang, n_chars`` and
    ``text``. Per source, leaves in order of ``doc_id`` form a tree in which every
    16 consecutive nodes, the last run often fewer, become one; what remains is
    the source's subroot. The subroots, in order of the sources' bytes, null
    first, form the tree of the root in the same way.

    Returns ``doc_id, leaf, subroot, root, proof`` and the columns ``more``,
    computed on ``docs``: one row per input row. ``proof`` lists, from the leaf
    up, the nodes left and right of the way to the root (see ``root_of``). Equal
    ids stand in order of their leaves, null ids first. An empty table has no
    root and gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # sorts null before every name
    item = F.struct("doc_id", *(c.alias(name) for name, c in more.items()))
    # written down first, as dealing rows by ranges reads them twice
    leaves = stored(docs.select(tree.alias("tree"), "doc_id", document_digest().alias("node"), item.alias("item")))
    levels, subroots = _grow(_numbered(leaves, "doc_id", "node"))
    sources = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("item"), "node")
    upper, top = _grow(_numbered(sources, "item"))
    top = top.select("tree", F.col("node").alias("root"), F.array().cast(PROOF).alias("proof"))
    tops = _descend(upper, top).select(F.col("item").alias("tree"), F.col("node").alias("subroot"), "root", "proof")
    found = _descend(levels, tops)
    return found.select("item.doc_id", F.col("node").alias("leaf"), "subroot", "root", "proof", *(f"item.{name}" for name in more))


def root_of(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """The digest of all nodes of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.flatten(F.transform(proof, lambda run: F.array(run["left"], run["right"]))), ""), 256)


def verify(copies: DataFrame) -> DataFrame:
    """Check copies of documents against the manifest of the originals.

    ``copies`` has the columns of the documents and ``found``, the text that the
    copy holds now. Returns ``doc_id, leaf, subroot, root, proof_sha256,
    folded_root, verified``: a copy is verified if its leaf and the original's
    proof lead to the root. Null equals null only.
    """
    sealed = manifest(copies, copy=document_digest(F.col("found")))
    folded = sealed.withColumn("folded_root", root_of(F.col("copy"), F.col("proof")))
    return folded.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )

"""A Merkle manifest of a corpus: digests that tell whether any document has changed since it was made.

Every document is a leaf. The leaves of a source form a tree in doc_id order, and the sources' roots
form one more tree in name order, so one root digest stands for the whole corpus. The inner nodes are
stored by content: a record leads from a node's digest to its children's digests. A document's proof is
found by descending from the root: the document's rank, written in base ``WIDTH``, says which child to
follow at each step, and the other children are collected. Documents below the same node share the way
to it, so a step costs as much as there are nodes on its level.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import materialize, scratch_path

#: Children of a node; the last node of a level may have fewer.
WIDTH = 3
#: Levels that one task builds above its share of the nodes.
LEVELS = 8
_NODE = "tree string, height int, pos long, n long, digest string, children array<string>"
_NO_STEPS = "cast(array() as array<struct<digit:int,others:array<string>>>)"


def document_digest(text: Column | str = "text") -> Column:
    """The sha256 of a document's fields, each as its length in bytes and its value, or ``-`` for null.

    ``text`` may be another text than the stored one, to tell whether that is still the document's.
    """
    fields = [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.col(text) if isinstance(text, str) else text]
    values = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def ranked(rows: DataFrame, order: list[str], tree: str | None = None) -> DataFrame:
    """``rows`` with pos (from 0, by ``order``) and n (their number), both within each ``tree``.

    ``order`` begins with ``tree``, if given. Tasks sort ranges of rows; only the ranges' sizes are summed up.
    """
    placed = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()))
    key = F.col(tree) if tree else F.lit(None).cast("string")
    sizes = placed.groupBy(key.alias("_tree"), "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_size"))
    whole = Window.partitionBy("_tree")
    before = F.sum("_size").over(whole.orderBy("_part")) - F.col("_size")
    sizes = sizes.select("_tree", F.col("_part").alias("_own"), (before - F.col("_first")).alias("_shift"), F.sum("_size").over(whole).alias("n"))
    return (placed.join(sizes, (F.col("_part") == F.col("_own")) & key.eqNullSafe(F.col("_tree")))
            .withColumn("pos", F.col("_at") + F.col("_shift")).drop("_part", "_own", "_at", "_shift", "_tree"))


def _parents(rows: pa.Table) -> pa.Table:
    """All nodes of up to ``LEVELS`` levels above neighbouring nodes of one tree."""
    rows = rows.sort_by("pos")
    digests, tree = rows["digest"].to_pylist(), rows["tree"][0].as_py()
    n, height, pos = rows["n"][0].as_py(), rows["height"][0].as_py(), rows["pos"][0].as_py()
    made = []
    for _ in range(LEVELS):
        if n == 1:
            break
        n, height, pos = -(-n // WIDTH), height + 1, pos // WIDTH
        runs = [digests[i:i + WIDTH] for i in range(0, len(digests), WIDTH)]
        digests = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
        made += [(tree, height, pos + i, n, digest, run) for i, (digest, run) in enumerate(zip(digests, runs))]
    kinds = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.string()))
    columns = zip(*made) if made else [[]] * len(kinds)
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds)],
                    names=["tree", "height", "pos", "n", "digest", "children"])


def store_trees(leaves: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the inner nodes of all trees of ``leaves`` (tree, pos, n, digest) below ``path``.

    Returns them and the trees' roots (tree, height, digest). The root of a single leaf is that leaf.
    """
    spark = leaves.sparkSession
    nodes = leaves.select("tree", F.lit(0).alias("height"), "pos", "n", "digest")
    roots = nodes.where("n = 1").select("tree", "height", "digest")
    nodes, made, step = nodes.where("n > 1"), [], 0
    while not made or not nodes.isEmpty():
        share = F.floor(F.col("pos") / WIDTH ** LEVELS)
        step += LEVELS
        nodes.groupBy("tree", share.alias("_share")).applyInArrow(_parents, _NODE).write.parquet(f"{path}/height-{step}")
        made.append(spark.read.schema(_NODE).parquet(f"{path}/height-{step}"))
        nodes = made[-1].where((F.col("height") == step) & (F.col("n") > 1)).drop("children")
    records = made[0]
    for more in made[1:]:
        records = records.union(more)
    return records, roots.union(records.where("n = 1").select("tree", "height", "digest"))


def descend(roots: DataFrame, records: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """The way from ``roots`` (tree, height, digest, steps) to the leaves: tree, pos, digest and steps.

    A step holds the digit of the child that was followed and the digests of the others. ``wanted``
    (tree, pos) names leaves; without it, all are reached.
    """
    def asked(nodes: DataFrame, height: int) -> DataFrame:
        if wanted is None:
            return nodes
        ways = wanted.select(F.col("tree").alias("_tree"), F.floor(F.col("pos") / WIDTH ** height).alias("_pos")).distinct()
        return nodes.join(ways, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("pos") == F.col("_pos")), "left_semi")

    found = asked(roots.where("height = 0").select("tree", F.lit(0).cast("long").alias("pos"), "digest", "steps"), 0)
    highest = roots.agg(F.max("height")).first()[0] or 0
    here = None
    for height in range(highest, 0, -1):
        begun = roots.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("pos"), "digest", "steps")
        here = begun if here is None else here.union(begun)
        # Equal nodes have the same digest, so one record serves them all.
        known = records.where(F.col("height") == height).select("digest", "children").dropDuplicates(["digest"])
        others = F.concat(F.slice("children", F.lit(1), F.col("digit")), F.slice("children", F.col("digit") + 2, F.lit(WIDTH)))
        here = asked(here.join(known, "digest").select("tree", "pos", "steps", "children", F.posexplode("children").alias("digit", "child")).select(
            "tree", (F.col("pos") * WIDTH + F.col("digit")).alias("pos"), F.col("child").alias("digest"),
            F.concat("steps", F.array(F.struct("digit", others.alias("others")))).alias("steps")), height - 1)
    return found if here is None else found.union(here)


@dataclass
class Manifest:
    """leaves: the documents' columns with tree (source), pos and digest; sources: tree, height, digest and
    pos; root: tree, height and digest of the one root, no row for an empty corpus; records: all inner nodes."""
    leaves: DataFrame
    sources: DataFrame
    root: DataFrame
    records: DataFrame
    source_records: DataFrame


def build_manifest(docs: DataFrame, path: str | None = None) -> Manifest:
    """The manifest of ``docs``, with its records written below ``path`` (by default in the scratch folder).

    ``docs`` has source, doc_id and digest (see :func:`document_digest`), and may have other columns. Null
    sources and ids come first; rows that repeat an id are leaves of their own, ordered by digest.
    """
    path = path or scratch_path(docs.sparkSession, "manifest")
    leaves = ranked(docs.withColumn("tree", F.col("source").cast("string")), ["tree", "doc_id", "digest"], "tree")
    records, roots = store_trees(leaves, f"{path}/documents")
    sources = materialize(ranked(roots, ["tree"]))
    tops = sources.select(F.lit(None).cast("string").alias("tree"), "pos", "n", "digest")
    source_records, root = store_trees(tops, f"{path}/sources")
    return Manifest(leaves, sources.drop("n"), root, records, source_records)


def proofs(manifest: Manifest, wanted: DataFrame | None = None) -> DataFrame:
    """The leaves with subroot, root and steps (from the leaf up to the root).

    ``wanted`` (tree, pos) names leaves; without it, every leaf gets its proof.
    """
    start = manifest.root.withColumn("steps", F.expr(_NO_STEPS))
    tops = descend(start, manifest.source_records).select("pos", "steps")
    sources = materialize(manifest.sources.join(tops, "pos"))
    ways = descend(sources.select("tree", "height", "digest", "steps"), manifest.records, wanted)
    ways = ways.select(F.col("tree").alias("_tree"), F.col("pos").alias("_pos"), F.reverse("steps").alias("steps"))
    root = manifest.root.first()
    named = sources.select(F.col("tree").alias("_source"), F.col("digest").alias("subroot"),
                           F.lit(root["digest"] if root else None).cast("string").alias("root"))
    return (manifest.leaves.join(ways, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("pos") == F.col("_pos")))
            .join(named, F.col("tree").eqNullSafe(F.col("_source"))).drop("_tree", "_pos", "_source", "n"))


def proof_digest(steps: str = "steps") -> Column:
    """The sha256 of all other children of a proof, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.flatten(F.transform(steps, lambda s: s["others"])), ""), 256)


def folded_root(digest: Column | str, steps: str = "steps") -> Column:
    """The root that follows from a leaf's ``digest`` and its proof; equal to the root only for the original leaf."""
    def parent(own: Column, step: Column) -> Column:
        left = F.array_join(F.slice(step["others"], F.lit(1), step["digit"]), "")
        right = F.array_join(F.slice(step["others"], step["digit"] + 1, F.lit(WIDTH)), "")
        return F.sha2(F.concat(left, own, right), 256)

    return F.aggregate(steps, F.col(digest) if isinstance(digest, str) else digest, parent)


def verified_documents(docs: DataFrame, present_text: str) -> DataFrame:
    """Whether each document of ``docs`` still has the text that its manifest was made from.

    ``present_text`` is the column with the text as found now. Returns doc_id, leaf, subroot, root,
    proof_sha256, folded_root and verified. A null in any column is a value of its own, other than an
    empty text. An empty table gives no rows.
    """
    leaves = docs.select("doc_id", "source", document_digest().alias("digest"), document_digest(present_text).alias("present"))
    return proofs(build_manifest(leaves)).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", proof_digest().alias("proof_sha256"),
        folded_root("present").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))

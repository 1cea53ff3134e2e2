import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from kestrel.llm.manifest import build_manifest, document_digest, proofs, verified_documents

from .samples import documents


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.source, row.lang, row.n_chars, text)])


def levels(nodes):
    out = [nodes]
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        out.append(nodes)
    return out


def proof(tree, place):
    steps = []
    for nodes in tree[:-1]:
        run = nodes[place // 3 * 3:place // 3 * 3 + 3]
        steps.append((place % 3, run[:place % 3] + run[place % 3 + 1:]))
        place //= 3
    return steps


def plain(rows):
    """The expected result, from trees held in memory."""
    sources = defaultdict(list)
    for row in rows:
        sources[row.source].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        sources[name].sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text)))
        trees[name] = levels([leaf(r, r.text) for r in sources[name]])
    top = levels([trees[name][-1][0] for name in names])
    out = []
    for at, name in enumerate(names):
        for place, row in enumerate(sources[name]):
            steps = proof(trees[name], place) + proof(top, at)
            folded = leaf(row, row.present)
            for digit, others in steps:
                folded = digest(*others[:digit], folded, *others[digit:])
            out.append((row.doc_id, trees[name][0][place], trees[name][-1][0], top[-1][0],
                        digest(*[x for _, others in steps for x in others]), folded, folded == top[-1][0]))
    return sorted(out, key=str)


def sample(spark):
    """Odd documents, a source with several levels, one with a single document, and repeated rows."""
    docs = documents(spark, extra=[(None, "no id"), (3, "again"), (3, "again")]).select("doc_id", "text", "lang", "source", F.lit(7).alias("n_chars"), "key")
    many = spark.range(100, 7000).select(F.col("id").alias("doc_id"), F.lit("line\nend").alias("text"), F.lit("de").alias("lang"),
                                         F.when(F.col("id") == 100, "é").otherwise("s1").alias("source"), F.lit(None).cast("int").alias("n_chars"),
                                         F.lit("k").alias("key"))
    return docs.union(many).withColumn("present", F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))


def test_changed_documents_are_found(spark):
    docs = sample(spark)
    assert sorted(map(tuple, verified_documents(docs, "present").collect()), key=str) == plain(docs.collect())
    assert verified_documents(docs.limit(0), "present").count() == 0
    single = docs.where("doc_id = 100").collect()
    assert list(map(tuple, verified_documents(docs.where("doc_id = 100"), "present").collect())) == plain(single)


def test_proofs_of_wanted_documents_only(spark):
    manifest = build_manifest(sample(spark).withColumn("digest", document_digest()))
    wanted = manifest.leaves.where("doc_id in (100, 2000, 6999) or doc_id is null")
    every = {(r.tree, r.pos): r for r in proofs(manifest).collect()}
    few = proofs(manifest, wanted.select("tree", "pos")).collect()
    assert len(few) == 4 and all(every[r.tree, r.pos] == r for r in few)

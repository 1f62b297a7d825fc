"""Manifests and proofs against trees built by hand."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cinefold.llm import merkle


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([joined(*found[-1][i : i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def siblings(tree, place):
    for level in tree[:-1]:
        start = place // 3 * 3
        yield from level[start:place] + level[place + 1 : start + 3]
        place //= 3


def expected(rows):
    """(key, leaf, subroot, root, digest of the proof) of rows (group, key, leaf), all distinct."""
    groups = {}
    for group, key, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((key, leaf))
    trees = [levels([leaf for _, leaf in members]) for members in groups.values()]
    top = levels([tree[-1][0] for tree in trees])
    return sorted(
        (key or 0, leaf, tree[-1][0], top[-1][0], joined(*siblings(tree, place), *siblings(top, i)))
        for i, (tree, members) in enumerate(zip(trees, groups.values())) for place, (key, leaf) in enumerate(members)
    )


def proved(manifest, requests=None):
    rows = manifest.prove(requests).select("key", "leaf", "subroot", "root", merkle.proof_digest(), merkle.fold("claim")).collect()
    assert all(row[-1] == row.root for row in rows)
    return sorted((row.key or 0, *row[1:5]) for row in rows)


# Over 2,187 leaves or groups take more than one page.
@pytest.mark.parametrize("group", ["cast(null as string)", "cast(id % 7 as string)", "cast(id as string)", "if(id < 2300, 'hot', cast(id % 90 as string))"])
def test_roots_and_proofs(spark, group):
    leaves = spark.range(2500).selectExpr(f"{group} as group", "id as key", "sha2(cast(id as string), 256) as leaf").withColumn("claim", F.col("leaf"))
    manifest = merkle.build_manifest(leaves)
    wanted = expected([(r.group, r.key, r.leaf) for r in leaves.collect()])
    assert proved(manifest) == wanted
    assert proved(manifest, manifest.leaves.where("key in (7, 2499)")) == [wanted[7], wanted[2499]]


def test_changed_rows_are_found(spark, documents):
    docs = documents.selectExpr("doc_id", "text", "lang", "source", "kept as n_chars", "'x' as leaf", "1 as place")
    rows = merkle.verify(docs.withColumn("received", F.replace("text", F.lit("tail"), F.lit(""))), "received").collect()
    assert len(rows) == docs.count() and {r.doc_id for r in rows if not r.verified} == {3}
    by_id = {r.doc_id: r for r in rows}
    assert by_id[4].leaf == joined("1:4", "-", "-", "-", "-")
    assert by_id[5].leaf == joined("1:5", "1:b", "2:en", "1:2", "0:")
    assert merkle.verify(docs.limit(0), "text").count() == 0

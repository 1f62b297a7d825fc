"""A Merkle manifest: one digest that stands for a whole table, and a proof for any of its rows.

Rows are leaves, ordered by key within their group. Every three consecutive digests
are hashed into one until each group has a single digest, and the groups' digests
likewise until one root is left. The manifest is a table of records, each a digest
with the digests it was made from. A proof descends from the root: the digits of the
leaf's rank choose a child at each record, and the other children are collected.
Read from the leaf upwards they are all that is needed to compute the root again.

Records are stored in pages of seven levels, so a table of any size is built and
searched in a few passes, and no task holds more than one page and its leaves.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinefold.llm.staging import staged
from cinefold.operators.frames import consecutive_ids

FANOUT = 3
PAGE_LEVELS = 7
PAGE_LEAVES = FANOUT**PAGE_LEVELS

RECORDS = "tree long, page long, pages long, top string, node string, children array<string>"
STEPS = "top string, node string, before array<string>, after array<string>"


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 (lowercase hex) of one row: each value as its UTF-8 length, a colon and the value; null is a hyphen."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def page_levels(nodes: int) -> int:
    """Levels of one page in a tree that has ``nodes`` nodes at the page's foot."""
    return next((level for level in range(PAGE_LEVELS) if FANOUT**level >= nodes), PAGE_LEVELS)


def _task() -> list[Column]:
    """What one task works on: a page of a large tree, or all trees of one page that start close together.

    Needs page, pages and tree, which is the rank of its first leaf. Either way that is less than two pages of nodes.
    """
    small = F.col("pages") == 1
    return [F.when(small, F.floor(F.col("tree") / PAGE_LEAVES)).otherwise(F.col("tree")).alias("place_of_task"),
            F.when(small, -1).otherwise(F.col("page")).alias("page_of_task")]


def _pages(nodes: DataFrame) -> DataFrame:
    return nodes.withColumns({"page": F.floor(F.col("place") / PAGE_LEAVES), "pages": F.ceil(F.col("nodes") / PAGE_LEAVES)})


def _records(_key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
    """The records above the nodes of each page, lowest level first; the last one is the page's top."""
    found = []
    nodes = nodes.sort_values(["tree", "place"])
    rows = zip(nodes["tree"], nodes["page"], nodes["pages"], nodes["nodes"], nodes["node"])
    for (tree, page, pages, n), members in groupby(rows, itemgetter(0, 1, 2, 3)):
        level, records = [row[4] for row in members], []
        for _ in range(page_levels(n)):
            runs = [level[at : at + FANOUT] for at in range(0, len(level), FANOUT)]
            level = [sha256("".join(run).encode()).hexdigest() for run in runs]
            records += zip(level, runs)
        found += [(tree, page, pages, level[0], node, run) for node, run in records]
    return pd.DataFrame(found, columns=["tree", "page", "pages", "top", "node", "children"])


def _build(nodes: DataFrame) -> tuple[list[tuple[DataFrame, DataFrame]], DataFrame]:
    """Pass by pass the nodes at the foot of the pages and their records; and the single top node of every tree.

    ``nodes`` has tree, place (from 0), nodes (how many the tree has) and node (a digest).
    """
    passes, most = [], nodes.agg(F.max("nodes")).first()[0] or 0
    while True:
        records = _pages(nodes.where("nodes > 1")).groupBy(*_task()).applyInPandas(_records, RECORDS)
        records = staged(records, "manifest-records")
        passes.append((nodes, records))
        tops = records.where("node = top").select("tree", F.col("page").alias("place"), F.col("pages").alias("nodes"), "node")
        nodes = tops.union(nodes.where("nodes = 1").select("tree", "place", "nodes", "node"))
        most = -(-most // PAGE_LEAVES)
        if most <= 1:
            return passes, nodes


def _descend(tops: DataFrame, requests: DataFrame, records: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Follow ``requests`` (tree, place, nodes) from the top of their page to its foot.

    ``tops`` has a row per page: tree, page, pages, its node and the path above it. The path
    of a node is, level by level upwards, the digests before and after it in its run.
    """
    kept = ["tree", "place", "nodes", *carried]
    schema = StructType([*requests.select(kept).schema, *StructType.fromDDL(STEPS)])

    def follow(_key: tuple, wanted: pd.DataFrame, page: pd.DataFrame) -> pd.DataFrame:
        stored, starts = page[page["before"].isna()], page[page["before"].notna()]
        children = dict(zip(stored["node"], stored["children"]))
        above = {row.tree: (row.top, row.node, list(row.before), list(row.after)) for row in starts.itertuples()}
        found = []
        for tree, place, nodes in zip(wanted["tree"], wanted["place"] % PAGE_LEAVES, wanted["nodes"]):
            top, node, above_before, above_after = above[tree]
            before, after = [], []
            for level in reversed(range(page_levels(nodes))):
                digit = place // FANOUT**level % FANOUT
                run = children[node]
                before.append("".join(run[:digit]))
                after.append("".join(run[digit + 1 :]))
                node = run[digit]
            found.append((top, node, before[::-1] + above_before, after[::-1] + above_after))
        steps = pd.DataFrame(found, wanted.index, ["top", "node", "before", "after"], object)
        return pd.concat([wanted[kept], steps], axis=1)

    nothing = F.lit(None)
    stored = records.select(*_task(), "tree", nothing.cast("string").alias("top"), "node", "children",
                            nothing.cast("array<string>").alias("before"), nothing.cast("array<string>").alias("after"))
    starts = tops.select(*_task(), "tree", "top", "node", nothing.cast("array<string>").alias("children"), "before", "after")
    wanted = _pages(requests).select(*_task(), *kept)
    by_task = ["place_of_task", "page_of_task"]
    return wanted.groupBy(by_task).cogroup(stored.union(starts).groupBy(by_task)).applyInPandas(follow, schema)


@dataclass
class Manifest:
    """The digests of one table. ``leaves`` has a row per leaf: key, claim, tree, place, nodes and node, its digest."""

    leaves: DataFrame
    root: str | None
    passes: list[tuple[DataFrame, DataFrame]]
    group_passes: list[tuple[DataFrame, DataFrame]]

    def prove(self, requests: DataFrame | None = None) -> DataFrame:
        """Proofs for all leaves, or for ``requests``, some rows of ``leaves``.

        Returns key, claim, leaf, subroot, root and, from the leaf's level upwards, the
        joined digests before and after it in each run.
        """
        spark = self.leaves.sparkSession
        renamed = {"place": "page", "nodes": "pages"}  # the nodes reached are the tops of the pages below
        tops = spark.createDataFrame([(0, 0, 1, self.root, self.root, [], [])] if self.root else [], f"tree long, page long, pages long, {STEPS}")
        for nodes, records in reversed(self.group_passes[1:]):
            tops = _descend(tops, nodes, records).withColumnsRenamed(renamed)
        subroots = _descend(tops, *self.group_passes[0], ("group_tree",))
        first, one = F.lit(0).cast("long").alias("page"), F.lit(1).cast("long").alias("pages")
        tops = subroots.select(F.col("group_tree").alias("tree"), first, one, F.col("node").alias("top"), "node", "before", "after")
        for nodes, records in reversed(self.passes[1:]):
            tops = _descend(tops, nodes, records).withColumnsRenamed(renamed)
        wanted = self.leaves if requests is None else requests
        found = _descend(tops, wanted, self.passes[0][1], ("key", "claim"))
        return found.select("key", "claim", F.col("node").alias("leaf"), F.col("top").alias("subroot"), F.lit(self.root).alias("root"), "before", "after")


def build_manifest(leaves: DataFrame) -> Manifest:
    """Build the manifest of ``leaves``: group, key (orders a group; null first), leaf (a digest) and claim.

    ``claim`` is a digest to be checked against the manifest, such as that of a copy
    received elsewhere; it travels with its leaf. Leaves with equal keys are ordered by
    digest, so repeated rows give the same root in any order. The null group comes first.
    An empty table has no root and no proofs.
    """
    spark = leaves.sparkSession
    rows = staged(leaves.select("group", "key", "leaf", "claim"), "manifest-leaves")
    before_first = spark.range(1).select(F.lit(-1).cast("long").alias("start"))
    rows = consecutive_ids(rows, ["group", "key", "leaf", "claim"], before_first, "rank")
    groups = staged(rows.groupBy("group").agg(F.min("rank").alias("tree"), F.count(F.lit(1)).alias("nodes")), "manifest-groups")
    placed = rows.join(groups.withColumnRenamed("group", "its_group"), F.col("group").eqNullSafe(F.col("its_group")))
    nodes = staged(
        placed.select("key", "claim", "tree", (F.col("rank") - F.col("tree")).alias("place"), "nodes", F.col("leaf").alias("node")),
        "manifest-nodes",
    )
    passes, subroots = _build(nodes)
    ordered = consecutive_ids(subroots.select(F.col("tree").alias("group_tree"), "node"), ["group_tree"], before_first, "place")
    n_groups = groups.count()
    ordered = staged(ordered.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(n_groups).cast("long").alias("nodes"), "node", "group_tree"), "manifest-subroots")
    group_passes, top = _build(ordered)
    root = top.first()
    return Manifest(nodes, root["node"] if root else None, passes, group_passes)


def fold(leaf: Column | str) -> Column:
    """The root that ``leaf`` leads to with the proof in the columns before and after."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    steps = F.arrays_zip("before", "after")
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def proof_digest() -> Column:
    """SHA-256 (lowercase hex) of all digests of the proof, from the leaf's level upwards."""
    others = F.zip_with("before", "after", lambda before, after: F.concat(before, after))
    return F.sha2(F.array_join(others, "").cast("binary"), 256)


def verify(docs: DataFrame, received: str = "received_text") -> DataFrame:
    """Build the manifest of ``docs`` and check each row, with its text as ``received``, against the root.

    A leaf covers doc_id, source, lang, n_chars and text; sources are groups ordered by
    doc_id. Returns doc_id, leaf, subroot, root, proof_sha256, folded_root (computed from
    the received row and the stored proof) and verified. Other columns are ignored.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    digest = leaf_digest(*fields, "text")
    claim = F.when(F.col(received).eqNullSafe(F.col("text")), digest).otherwise(leaf_digest(*fields, received))
    leaves = docs.select(F.col("source").alias("group"), F.col("doc_id").cast("long").alias("key"), digest.alias("leaf"), claim.alias("claim"))
    proofs = build_manifest(leaves).prove()
    checked = proofs.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), fold("claim").alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))

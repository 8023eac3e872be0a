"""Merkle manifest of a dataset: one root over all rows, and for each row the proof that it belongs to it."""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from transit_lakehouse.llm.common import ranked
from transit_lakehouse.session import checkpointed, ship_package

#: Levels of a tree that one task works through; its block then holds at most 2 ** LEVELS nodes.
LEVELS = 12


def row_digest(*columns: Column) -> Column:
    """Hex SHA-256 of a row's values, each ``-`` if null, else its UTF-8 byte count, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``proof``; equal to the known root if nothing changed."""
    def joined(digest: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith("<"), F.concat(sibling, digest)).otherwise(F.concat(digest, sibling)), 256)

    return F.aggregate(proof, leaf, joined)


def proof_siblings(proof: Column) -> Column:
    """The digests in ``proof`` in a row, from the leaf's level to the root's."""
    return F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), "")


def digests_upwards(leaves: list[str], height: int) -> dict[tuple[int, int], str]:
    """Digests of all nodes by (level, place), up to the one at ``height``.

    A queue ordered by node brings every node its children's digests when its turn comes.
    """
    queue = [(0, place, place, digest) for place, digest in enumerate(leaves)]
    nodes = {}
    while queue:
        node, received = queue[0][:2], []
        while queue and queue[0][:2] == node:
            received.append(heappop(queue)[3])
        level, place = node
        nodes[node] = digest = sha256("".join(received).encode()).hexdigest() if level else received[0]
        if level < height:
            heappush(queue, (level + 1, place // 2, place, digest))
    return nodes


def proofs_downwards(nodes: dict[tuple[int, int], str], height: int, above: list[str]) -> list[list[str]]:
    """Every leaf's proof, given the top node's own proof ``above``.

    The same nodes in reverse order: each hands its children the steps above them. A step is the
    sibling's digest after ``<`` or ``>`` for its side, or empty where a node has no sibling.
    """
    queue, proofs = [(-height, 0, above)], []
    while queue:
        level, place, proof = heappop(queue)
        if level == 0:
            proofs.append(proof)
            continue
        below = -level - 1
        for child in (2 * place, 2 * place + 1):
            if (below, child) in nodes:
                sibling = nodes.get((below, child ^ 1))
                step = "" if sibling is None else "<>"[child % 2 == 0] + sibling
                heappush(queue, (-below, child, [step, *proof]))
    return proofs


def _height(nodes: int, levels: int) -> int:
    """Levels above a block of a tree whose widest level has ``nodes`` nodes."""
    return min(levels, (nodes - 1).bit_length())


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, the row's gapless place in its ``tree``, and ``nodes``, the tree's number of rows."""
    in_order = checkpointed(rows.orderBy("tree", *order).withColumn("_at", F.monotonically_increasing_id()))
    placed = ranked(in_order, ["tree"], F.shiftright("_at", 33), ["_at"], "place").drop("_at")
    return checkpointed(placed.join(in_order.groupBy("tree").agg(F.count("*").alias("nodes")), "tree"))


def _layers(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """``leaves`` and, layer by layer, the top nodes of all blocks below, until each tree has one node."""
    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        height = _height(block["nodes"][0].as_py(), levels)
        digest = digests_upwards(block["digest"].to_pylist(), height)[height, 0]
        return pa.table({"tree": block["tree"][:1], "place": pa.array([block["place"][0].as_py() >> levels]),
                         "nodes": pa.array([(block["nodes"][0].as_py() - 1 >> levels) + 1]),
                         "digest": pa.array([digest])})

    layers = [leaves]
    while (layers[-1].agg(F.max("nodes")).first()[0] or 0) > 1:
        nodes = layers[-1].select("tree", "place", "nodes", "digest")
        layers.append(checkpointed(nodes.groupBy("tree", F.shiftright("place", levels)).applyInArrow(
            top, "tree string, place long, nodes long, digest string")))
    return layers


def _proven(layer: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``layer`` with every node's ``proof``, from the proofs of its blocks' top nodes in ``above``.

    ``above`` also brings the digests ``subroot`` and ``root``.
    """
    def descend(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        height = _height(block["nodes"][0].as_py(), levels)
        nodes = digests_upwards(block["digest"].to_pylist(), height)
        proofs = proofs_downwards(nodes, height, top["proof"][0].as_py())
        same = pa.array([0] * block.num_rows)
        return (block.append_column("proof", pa.array(proofs, pa.list_(pa.string())))
                .append_column("subroot", top["subroot"].take(same)).append_column("root", top["root"].take(same)))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in layer.schema.fields)
    return (layer.groupBy("tree", F.shiftright("place", levels))
            .cogroup(above.select("tree", "place", "proof", "subroot", "root").groupBy("tree", "place"))
            .applyInArrow(descend, f"{fields}, proof array<string>, subroot string, root string"))


def _all_proven(layers: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    for layer in layers[-2:0:-1]:
        tops = checkpointed(_proven(layer, tops, levels))
    return _proven(layers[0], tops, levels)


def merkle_manifest(docs: DataFrame, fields: list[str], group_col: str = "lang", id_col: str = "doc_id",
                    keep: list[str] | None = None, levels: int = LEVELS) -> DataFrame:
    """Columns ``keep`` (default: the id) with each row's ``leaf, subroot, root`` and ``proof``.

    A leaf is the digest of the values of ``fields``. Per group the leaves are ordered by id, and
    every two neighbours get a node that digests both, level by level, until the group's subroot
    is left; a node without neighbour is digested alone. Subroots ordered by group lead to the
    root in the same way. ``proof`` lists what :func:`folded_root` needs from the leaf to the root.

    Only ids and digests are sorted and shuffled. Trees are worked through in blocks of
    ``2 ** levels`` nodes, first upwards and then back down, so a group of any size spreads over the cluster.

    A null group is a group of its own and comes first, as do null ids; equal ids are ordered by
    digest; repeated rows are leaves of their own; an empty table gives no rows. Kept columns may
    have any names but those of the new ones.
    """
    ship_package(docs.sparkSession)
    keep = [id_col] if keep is None else keep
    names = {c: f"_{n}" for n, c in enumerate(keep)}
    leaves = checkpointed(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string")), F.lit("")).alias("tree"),
        F.col(f"`{id_col}`").alias("_id"), row_digest(*(F.col(f"`{c}`") for c in fields)).alias("digest"),
        *(F.col(f"`{c}`").alias(n) for c, n in names.items())))
    groups = _layers(_placed(leaves, ["_id", "digest"]).drop("_id"), levels)
    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    whole = _layers(_placed(subroots, ["group"]), levels)
    nothing = F.array().cast("array<string>").alias("proof")
    root = whole[-1].select("tree", "place", nothing, F.lit(None).cast("string").alias("subroot"),
                            F.col("digest").alias("root"))
    tops = _all_proven(whole, root, levels).select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "proof",
        F.col("digest").alias("subroot"), "root")
    proven = _all_proven(groups, checkpointed(tops), levels)
    return proven.select(*(F.col(n).alias(c) for c, n in names.items()), F.col("digest").alias("leaf"), "subroot", "root",
                         "proof")

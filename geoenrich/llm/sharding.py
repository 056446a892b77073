"""Sharding by a hierarchical weighted hash tree.

Shards hang below racks and racks below regions.  A document descends from the root: at
each level every child draws a number from a hash of the document and the child's name,
scaled by the weight of the shards below it, and the smallest draw wins.  A draw depends on
nothing else, so a changed weight moves documents only into or out of the subtree whose
weight changed, and a shard added in a region of its own takes documents only into itself.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.numbering import number_within
from geoenrich.session import checkpoint_root

#: region -> rack -> {shard number: weight}
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]


def even_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> dict[str, dict[str, dict[int, float]]]:
    """Shards of equal weight, filled up rack by rack and region by region."""
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(f"region{rack // racks_per_region}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def add_shard(tree: Tree, shard: int, weight: float = 1.0) -> dict:
    """The tree with one more shard, in a region and rack of its own."""
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _draw(key: Column, child: str, weight: float) -> Column:
    """An exponential draw with rate ``weight``: the smallest of several wins in proportion."""
    unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(child)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(unit) / F.lit(float(weight))


def _choose(key: Column, children: list[tuple[str, float, Column]]) -> Column:
    """The value of the child with the smallest draw; children without weight never win."""
    able = [c for c in children if c[1] > 0]
    if len(able) == 1:
        return able[0][2]
    draws = F.array(*[_draw(key, name, weight) for name, weight, _ in able])
    best = F.array_position(draws, F.array_min(draws))
    return reduce(lambda rest, i: F.when(best == i + 1, able[i][2]).otherwise(rest), range(len(able) - 1), able[-1][2])


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that ``key`` falls into; a null key is a key of its own."""
    regions = []
    for region, racks in tree.items():
        below = [(f"{region}/{rack}", sum(shards.values()),
                  _choose(key, [(f"{region}/{rack}/{s}", w, F.lit(s)) for s, w in shards.items()]))
                 for rack, shards in racks.items() if sum(shards.values()) > 0]
        if below:
            regions.append((region, sum(weight for _, weight, _ in below), _choose(key, below)))
    if not regions:
        raise ValueError("the tree has no shard with a weight")
    return _choose(key, regions).cast("int")


def assign_shards(documents: DataFrame, tree: Tree, grown: Tree | None = None, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 1 and null counts as empty; ``slot`` numbers a
    shard's documents from 0 without gaps; ``grown_shard`` is the shard under ``grown``
    (null without one).  Repeated rows fall into the same shard and get slots of their own.
    """
    checkpoint_root(documents.sparkSession)
    content = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    key = F.col(doc_id)
    placed = documents.select(
        key.alias("doc_id"), (F.octet_length(content) + F.lit(1)).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"), shard_of(key, tree).alias("shard"),
        (shard_of(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard")).checkpoint()
    return number_within(placed, ["shard"], ["doc_id", "text_crc32", "size"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")

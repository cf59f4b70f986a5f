"""Sharding by a hierarchical weighted hash tree.

Shards hang below racks, racks below regions. A row descends the tree: on each level
every child draws ``ln(u) / weight`` from a hash of the row's key and the child's name,
and the highest draw wins, so children get rows in proportion to their weights. A
change of weight below one node moves rows only into or out of that node's subtree. A
new shard stands in a region of its own, so rows move to it alone.

The key alone decides; rows with equal or null keys go to the same shard. Slots number
the rows of a shard from 0 without gaps, in an order fixed by the rows themselves. An empty
table gives an empty result, and columns besides key and text are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Region -> rack -> shard -> weight.
ShardTree = dict[int, dict[int, dict[int, float]]]

ROWS_PER_BUCKET = 50_000


def even_tree(shards: int, racks: int = 2, per_rack: int = 4) -> ShardTree:
    """Shards of weight 1, filled rack by rack."""
    tree: ShardTree = {}
    for shard in range(shards):
        region, rest = divmod(shard, racks * per_rack)
        tree.setdefault(region, {}).setdefault(rest // per_rack, {})[shard] = 1.0
    return tree


def with_new_shard(tree: ShardTree, weight: float = 1.0) -> ShardTree:
    """The tree with one more shard, in a new region that takes rows only for it."""
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return {**tree, max(tree) + 1: {0: {shard: weight}}}


def _levels(tree: ShardTree) -> list[dict[str, list[tuple[str, float]]]]:
    """For each level, the children (path, weight) below each node's path."""
    def weight(node: float | dict) -> float:
        return sum(map(weight, node.values())) if isinstance(node, dict) else node

    levels, nodes = [], {"": tree}
    while nodes:
        levels.append({path: [(f"{path}/{name}", weight(below)) for name, below in node.items()]
                       for path, node in nodes.items()})
        nodes = {f"{path}/{name}": below for path, node in nodes.items() for name, below in node.items()
                 if isinstance(below, dict)}
    return levels


def _draw(key: Column, path: Column, weight: Column) -> Column:
    """ln(u) / weight with u in (0, 1), from 53 bits of a hash of key and path."""
    bits = F.shiftrightunsigned(F.xxhash64(key, path), 11)
    return F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / weight


def with_shard(rows: DataFrame, key: str, tree: ShardTree, name: str) -> DataFrame:
    """Add the shard that each row's key reaches, as column ``name``."""
    rows = rows.withColumn(name, F.lit(""))
    for level in _levels(tree):
        below = F.create_map(*[part for path, children in level.items() for part in (F.lit(path), F.array(*[
            F.struct(F.lit(child).alias("path"), F.lit(weight).alias("weight")) for child, weight in children]))])
        draws = F.transform(below[F.col(name)], lambda c: F.struct(
            _draw(F.col(key), c["path"], c["weight"]).alias("draw"), c["path"].alias("path")))
        rows = rows.withColumn(name, F.array_max(draws)["path"])
    return rows.withColumn(name, F.substring_index(name, "/", -1).cast("int"))


def number_slots(rows: DataFrame, shard: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in many tasks for each shard.

    Rows are dealt into hash buckets of bounded size; each bucket is numbered on its
    own and shifted by the rows of the buckets before it.
    """
    buckets = max(1, -(-rows.count() // ROWS_PER_BUCKET))
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order, F.lit("slot")), F.lit(buckets)))
    sizes = dealt.groupBy(shard, "_bucket").count()
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(shard, "_bucket").orderBy(*order)
    return (dealt.withColumn("_place", F.row_number().over(inside) - 1)
            .join(starts, [shard, "_bucket"])
            .withColumn(slot, F.col("_start") + F.col("_place"))
            .drop("_bucket", "_start", "_place"))


def assign_shards(docs: DataFrame, tree: ShardTree, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document its size, text checksum, shard, slot and shard in the grown tree.

    The size is the text's UTF-8 bytes plus 16; a null text has none and checksum 0.
    Only these few numbers are shuffled, never the text.
    """
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.col(key), (F.length(data) + 16).cast("long").alias("size"),
                       F.crc32(data).alias("text_crc32"), F.lit("key").alias("law"))
    rows = with_shard(with_shard(rows, key, tree, "shard"), key, with_new_shard(tree), "grown_shard")
    return number_slots(rows, "shard", [key, "size", "text_crc32"])

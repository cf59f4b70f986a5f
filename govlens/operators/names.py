"""Sites listed under several ids with slightly different names.

Two names at most two edits apart, cut into five pieces, agree on at least three of them.
An edit shifts what follows by one character at most, so the agreeing pieces stand at few
possible places in the other name. Names of one owner meet on a hash of what is left when
two pieces are taken out, for every choice and every possible shift, and the edit distance
of those that meet is measured. No pair within the distance is missed, and names that have
little in common never meet. Where an owner has few names, comparing them all is less work
than listing the hashes.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlens.functions import norm_key
from govlens.session import staged

MAX_EDITS = 2
MIN_FUZZY_LENGTH = 10
PIECES = 5
#: Up to so many names of an owner are compared each with each: fewer pairs than a name has hashes.
FEW_NAMES = 100
#: How far the text between the two pieces taken out may be shifted, by how much longer the other name is.
SHIFTS = {0: (-1, 0, 1), 1: (0, 1), 2: (0, 1, 2)}


def _left_over(longer: Column, shift: Column) -> Column:
    """Hash of a name without pieces ``i`` and ``j`` of a name that is ``longer`` characters shorter."""
    size = F.length("name") - longer

    def cut(piece: Column) -> Column:
        return F.floor(size * piece / PIECES).cast("int")

    i, j = F.col("c.i"), F.col("c.j")
    parts = [(F.lit(0), cut(i), F.lit(0)), (cut(i + 1), cut(j), shift), (cut(j + 1), size, longer)]
    return F.xxhash64("owner", size, i, j, *[F.substr("name", begin + moved + 1, end - begin) for begin, end, moved in parts])


def _all_pairs(names: DataFrame) -> DataFrame:
    """Near-equal pairs among the names of each owner, found by comparing all of them."""
    one, other = names.toDF("id_a", "owner", "name_a"), names.toDF("id_b", "owner", "name_b")
    return one.join(other.hint("merge"), "owner").where(
        (F.col("id_a") < F.col("id_b")) & (F.abs(F.length("name_a") - F.length("name_b")) <= MAX_EDITS)
        & (F.levenshtein("name_a", "name_b", MAX_EDITS) >= 0)).select("id_a", "id_b", "name_a", "name_b")


def _pairs_by_pieces(names: DataFrame) -> DataFrame:
    """Near-equal pairs among the names of each owner, found by the hashes of what two pieces leave over."""
    out = list(combinations(range(PIECES), 2))

    def keys(choices: list[tuple[int, int, int, int]], name: str) -> DataFrame:
        listed = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip("ijls", c, strict=True)]) for c in choices])
        return names.select("id", "owner", "name", F.explode(listed).alias("c")).select(
            F.col("id").alias(name), _left_over(F.col("c.l"), F.col("c.s")).alias("key"))

    shorter = keys([(i, j, 0, 0) for i, j in out], "id_a")
    other = keys([(i, j, longer, s) for i, j in out for longer, shifts in SHIFTS.items() for s in shifts], "id_b")
    met = shorter.join(other.hint("merge"), "key").where("id_a != id_b").select(
        F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b")).distinct()
    text = names.select("id", "name")
    return (met.join(text.toDF("id_a", "name_a").hint("merge"), "id_a").join(text.toDF("id_b", "name_b").hint("merge"), "id_b")
            .where(F.levenshtein("name_a", "name_b", MAX_EDITS) >= 0).select("id_a", "id_b", "name_a", "name_b"))


def near_equal_names(names: DataFrame) -> DataFrame:
    """Pairs (id_a, id_b, edits) of different names of one owner, at most two edits apart.

    ``names`` has ``id``, ``owner`` and ``name``, one row for each different name of an owner.
    Names yield far more hashes and pairs than their size lets Spark expect, so no join here
    may broadcast a side.
    """
    long = names.where(F.length("name") >= MIN_FUZZY_LENGTH).select("id", "owner", "name")
    counted = long.join(long.groupBy("owner").agg(F.count("*").alias("names")).hint("merge"), "owner")
    few, many = (counted.where(c).select("id", "owner", "name") for c in (
        F.col("names").between(2, FEW_NAMES), F.col("names") > FEW_NAMES))
    return _all_pairs(few).unionByName(_pairs_by_pieces(many)).select(
        "id_a", "id_b", F.levenshtein("name_a", "name_b", MAX_EDITS).alias("edits"))


def near_equal_site_names(sites: DataFrame) -> DataFrame:
    """Pairs of different site ids whose rows have the same owner and nearly the same name.

    Owners and names are stripped and lower-cased; null and empty ones match nothing. Names
    of fewer than ten characters must be equal. ``edits`` is the least over all rows of the
    two ids. The pairs are for a person to confirm: nothing is merged, and two sites that
    each match a third one are no pair by that alone.
    """
    keyed = (sites.select("site_id", norm_key("owner").alias("owner"), norm_key("site_name").alias("name"))
             .where("owner != '' and name != ''").distinct())
    names = staged(keyed.groupBy("owner", "name").agg(F.count("*").alias("sites"))
                   .withColumn("id", F.monotonically_increasing_id()), "site_names")
    members = keyed.join(names.hint("merge"), ["owner", "name"]).select("site_id", "id")
    equal = names.where("sites > 1").select(F.col("id").alias("id_a"), F.col("id").alias("id_b"), F.lit(0).alias("edits"))
    near = near_equal_names(names.select("id", "owner", "name")).unionByName(equal)
    pairs = (near.join(members.toDF("site_x", "id_a").hint("merge"), "id_a").join(members.toDF("site_y", "id_b").hint("merge"), "id_b")
             .where("site_x != site_y and (id_a != id_b or site_x < site_y)"))
    return pairs.groupBy(F.least("site_x", "site_y").alias("site_a"), F.greatest("site_x", "site_y").alias("site_b")).agg(
        F.min("edits").alias("edits"))

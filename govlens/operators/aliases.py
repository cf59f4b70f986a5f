"""Suggestions for department spellings that the alias table lacks.

Short forms keep the first letter of a name and take their other letters from it in order:
initials (HR), cut words (Comms) or both (IT Dept). The best alignment of a spelling to each
known name gives a score between 0 and 1. Suggestions are for a person to add to the alias
table; nothing is renamed by them.
"""

from __future__ import annotations

import re
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.functions import norm_key

MIN_CONFIDENCE = 0.6
#: Words that a short form may stand for although the listed name leaves them out.
UNSAID = ("", " department", " services", " office")
#: What a letter is worth that follows a gap inside a word; others are worth 1.
AFTER_GAP = 0.4


def alignment(short: str, name: str) -> float:
    """How well the letters of ``short`` can be taken from ``name`` in order, from 0 to 1.

    A name of which whole words are left out counts less.
    """
    letters = re.sub(r"[\W_]+", "", short)
    name = " ".join(re.findall(r"[^\W_]+", name))
    words = name.split()
    if not letters or not words or letters[0] != name[0]:
        return 0.0

    @cache
    def best(done: int, place: int, near: bool) -> tuple[float, int]:
        """Worth of the letters from ``done`` on, found from ``place`` on, and the words they begin."""
        if done == len(letters):
            return 0.0, 0
        found = (-1000.0, 0)
        at = name.find(letters[done], place)
        while at >= 0:
            begins = at == 0 or name[at - 1] == " "
            worth, begun = best(done + 1, at + 1, True)
            found = max(found, (worth + (1.0 if begins or (near and at == place) else AFTER_GAP), begun + begins))
            at = name.find(letters[done], at + 1)
        return found

    worth, begun = best(0, 0, False)
    return max(0.0, worth / len(letters)) * (0.5 + 0.5 * min(1.0, begun / len(words)))


def best_alignment(short: str, name: str) -> float:
    """The alignment to the name, or to the name with a word that it may leave out."""
    return max(alignment(short, name + unsaid) for unsaid in UNSAID)


def suggest_aliases(spellings: DataFrame, aliases: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """One row for each spelling that ``aliases`` lacks.

    ``spellings`` has ``department`` as typed, one row per use. Returns ``spelling``
    (stripped and lower-cased), ``uses``, the ``suggested_department`` and the
    ``confidence`` in it; both are null below ``min_confidence``. Where two departments
    fit equally well, the confidence is halved.
    """
    known = aliases.select(norm_key("alias").alias("name"), "department").union(
        aliases.select(norm_key("department"), "department")).where("name != ''").distinct()
    unknown = (spellings.groupBy(norm_key("department").alias("spelling")).agg(F.count("*").alias("uses"))
               .where("spelling != ''").join(known, F.col("spelling") == F.col("name"), "left_anti"))
    met = unknown.select("spelling", F.substring("spelling", 1, 1).alias("first")).join(
        known.withColumn("first", F.substring("name", 1, 1)), "first")

    def score(batches):
        for batch in batches:
            yield pd.DataFrame({"spelling": batch["spelling"], "department": batch["department"],
                                "score": [best_alignment(*pair) for pair in zip(batch["spelling"], batch["name"], strict=True)]})

    scored = (met.select("spelling", "department", "name").mapInPandas(score, "spelling string, department string, score double")
              .groupBy("spelling", "department").agg(F.max("score").alias("score")))
    top = scored.groupBy("spelling").agg(F.max("score").alias("_top")).withColumnRenamed("spelling", "_spelling")
    best = (scored.join(top, (F.col("spelling") == F.col("_spelling")) & (F.col("score") == F.col("_top"))).groupBy("spelling")
            .agg(F.min("department").alias("suggested_department"), (F.max("score") / F.when(F.count("*") > 1, 2).otherwise(1)).alias("confidence"))
            .where(F.col("confidence") >= min_confidence))
    return unknown.join(best, "spelling", "left").select("spelling", "uses", "suggested_department", "confidence")

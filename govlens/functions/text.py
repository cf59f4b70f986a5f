"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from govlens.taxonomy import MOJIBAKE_REPLACEMENTS

# Leading or trailing white space (spaces, tabs, line breaks). Spark's trim() only
# removes spaces, so exports with tab-ended values need the regex form.
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """White space removed at both ends; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def norm_key(c: Column | str) -> Column:
    """Matching key for identities, departments and directories: stripped, lower-cased."""
    return F.lower(strip(c))


def repair_mojibake(c: Column | str, replacements=MOJIBAKE_REPLACEMENTS) -> Column:
    """Replace mis-decoded sequences, longest first, as literal text."""
    ordered = sorted(replacements, key=lambda pair: -len(pair[0]))
    out = _col(c)
    for bad, good in ordered:
        out = F.replace(out, F.lit(bad), F.lit(good))
    return out

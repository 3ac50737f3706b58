"""What changed between two versions of the feature table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechframe.functions import features as fx


def snapshot_changes(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """One row per ``filename`` whose labels or feature vectors differ between two wide tables.

    ``change`` is 'added', 'removed' or 'changed'; for changed clips ``relabelled`` and
    ``remeasured`` say which of the two sets differs. Repeated rows and times don't matter, nulls
    are equal to each other, as are NaN values and both zeros. A version without rows is an error.

    Sets are compared by their size and a sum of checksums of their members, so a clip with very
    many rows is summed up before it is shuffled.
    """
    sides = {"old": baseline, "new": current}
    for side, rows in sides.items():
        if rows.isEmpty():
            raise ValueError(f"the {'baseline' if side == 'old' else 'current'} version has no rows")
    members = []
    for side, rows in sides.items():
        # Adding 0 turns the negative zero into the usual one.
        vector = F.transform(fx.pack(fx.feature_names()), lambda x: x + F.lit(0).cast("float"))
        texts = {"label": F.coalesce(F.concat(F.lit("="), F.col("emotion")), F.lit("")), "vector": vector.cast("string")}
        of_row = F.array(*(F.struct(F.lit(kind).alias("kind"), F.md5(text).alias("member")) for kind, text in texts.items()))
        members.append(rows.select("filename", F.lit(side).alias("side"), F.explode(of_row).alias("_x")).select("filename", "side", "_x.*"))
    distinct = members[0].union(members[1]).distinct()
    parts = [F.conv(F.substring("member", first, 15), 16, 10).cast("decimal(38,0)") for first in (1, 16)]

    def members_of(side: str, kind: str) -> Column:
        mine = (F.col("side") == side) & (F.col("kind") == kind)
        return F.struct(F.count_if(mine).alias("n"), *(F.coalesce(F.sum(F.when(mine, p)), F.lit(0)).alias(f"s{i}") for i, p in enumerate(parts)))

    sets = distinct.groupBy("filename").agg(*(members_of(s, k).alias(f"{s}_{k}") for s in sides for k in ("label", "vector")))
    change = F.when(F.col("old_vector.n") == 0, "added").when(F.col("new_vector.n") == 0, "removed").otherwise("changed")
    relabelled, remeasured = (F.col(f"old_{k}") != F.col(f"new_{k}") for k in ("label", "vector"))
    return sets.where(relabelled | remeasured).select(
        "filename",
        change.alias("change"),
        F.when(change == "changed", relabelled).alias("relabelled"),
        F.when(change == "changed", remeasured).alias("remeasured"),
    )

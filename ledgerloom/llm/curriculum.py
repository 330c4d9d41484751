"""Mixing sources by weights that change over the training run.

A source's weight schedule says how strongly it is drawn on at each moment of training,
from 0 to 1.  The integral of the schedule is the source's weight in the whole mix.  A
document is due at the moment when the demand for its source has used up the documents
before it, so sorting by that moment gives the training order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.rows import keyed, near, row_key, same_row
from ledgerloom.llm.running import add_before
from ledgerloom.llm.storage import stored
from ledgerloom.llm.text_stats import WORD
from ledgerloom.operators.ranking import with_position

# (moment, weight) points joined by straight lines; in total these weigh 1, 2 and 3.  The
# first source is drawn on evenly, the second mostly early, the third mostly late.
SCHEDULES = (((0.0, 1.0), (1.0, 1.0)), ((0.0, 3.0), (1.0, 1.0)), ((0.0, 2.0), (1.0, 4.0)))
MOST_PASSES = 3


def plan_mix(docs: DataFrame, schedules: tuple = SCHEDULES, most: int = MOST_PASSES) -> DataFrame:
    """How often and when each document is used.

    Returns per row: doc_id, row_key, source, size (words), source_size, target (of the
    source), passes, taken (size times passes) and moments (one per pass).  The schedules go to
    the sources in turn, by code point, null last.  Together the targets are the size of all
    documents; none exceeds ``most`` times its source's size, and what that leaves over goes to
    the others by weight.  A document is used ``most`` times at most.

    A source is used whole as often as its target holds it.  What is left of the target goes to
    some of its documents, of all sizes, picked so that less is missing than the smallest unused
    one has.  Which of equal size they are depends on a hash of the row, so reruns agree.  Null and
    empty texts have size 0; they are used as often as their source's full passes.  A text of any
    length is counted whole.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(f"{WORD}+")), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", row_key(docs).alias("row_key"), "source", size.alias("size")), "sizes")
    sources = stored(_source_plans(sized, schedules, most), "sources")
    n_sources = sources.count()
    in_source = F.col("doc.source").eqNullSafe(F.col("plan.source"))
    plans = near(sources.select("source", "position", "rest"), n_sources).alias("plan")
    placed = stored(
        sized.alias("doc").join(plans, in_source).select("doc.*", "position", "rest", F.lit(1).alias("one")), "placed"
    )
    n_rows = placed.count()
    kinds = placed.where("size > 0 and rest > 0").groupBy("position", "size", "rest").agg(F.count("*").alias("rows"))
    picked = kinds.groupBy("position").applyInPandas(_last_pass, "position long, size long, picked long")
    picked = stored(picked, "picked")

    row = ["doc_id", "row_key"]
    ranked = add_before(placed, ["position", "size"], row, "one", n_rows).withColumnRenamed("before", "rank")
    timed = add_before(stored(ranked, "ranked"), ["position"], row, "size", n_rows)
    joined = timed.join(near(picked, picked.count()), ["position", "size"], "left").join(
        near(sources.drop("source", "rest"), n_sources), "position"
    )
    again = F.coalesce(F.col("rank") < F.col("picked"), F.lit(False)).cast("int")
    middle = F.col("before") + F.col("size") / 2
    in_last = middle * F.try_divide("rest", "source_size")

    def used(k: F.Column) -> F.Column:
        """Words taken from the source before pass ``k`` of this document, as a part of its weight."""
        words = (k - 1) * F.col("source_size") + F.when(k <= F.col("full"), middle).otherwise(in_last)
        return F.coalesce(F.try_divide(words * F.col("weight"), "target"), F.lit(0.0))

    moments = F.transform(F.sequence(F.lit(1), "passes"), lambda k: _moment(used(k)))
    return (
        joined.withColumn("passes", F.least(F.col("full") + again, F.lit(most)))
        .withColumn("taken", F.col("size") * F.col("passes"))
        .withColumn("moments", F.when(F.col("passes") > 0, moments).otherwise(F.array().cast("array<double>")))
        .select("doc_id", "row_key", "source", "size", "source_size", "target", "passes", "taken", "moments")
    )


def mix(docs: DataFrame, schedules: tuple = SCHEDULES, most: int = MOST_PASSES) -> DataFrame:
    """``docs`` in training order, each document as often as the mix uses it."""
    uses = plan_mix(docs, schedules, most).select("doc_id", "row_key", F.explode("moments").alias("moment"))
    # Equal rows have a plan each, so they are joined as one.
    whole = keyed(docs).dropDuplicates(["doc_id", "row_key"]).alias("whole")
    ordered = whole.join(uses.alias("uses"), same_row("whole", "uses")).select("doc", "moment")
    return ordered.repartitionByRange("moment").sortWithinPartitions("moment").select("doc.*")


def _source_plans(sized: DataFrame, schedules: tuple, most: int) -> DataFrame:
    """Per source: its position, size, schedule, target, the ``full`` passes in it and the ``rest`` in words."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.withColumn("unnamed", F.col("source").isNull())
    ordered = with_position(totals, ["unnamed", "source"], "n_sources").drop("unnamed", "n_sources")
    lines = [_pieces(schedule) for schedule in schedules]
    schema = (
        "schedule long, weight double, "
        "pieces array<struct<t:double,until:double,w:double,slope:double,used:double,used_after:double>>"
    )
    table = sized.sparkSession.createDataFrame([(i, p[-1][-1], p) for i, p in enumerate(lines)], schema)
    turn = (F.col("position") % len(schedules)).alias("schedule")
    weighed = ordered.select("*", turn).join(F.broadcast(table), "schedule").drop("schedule")
    shared = share_out(weighed, most)
    full = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    return shared.withColumn("full", full).withColumn("rest", F.col("target") - F.col("full") * F.col("source_size"))


def share_out(sources: DataFrame, most: float) -> DataFrame:
    """Add ``target``: all of ``source_size`` split by ``weight``, none above ``most`` times its own size.

    Raises the words per unit of weight until what the capped sources leave over is used up.
    """
    cap = F.col("source_size") * most
    unit, n_capped = 0.0, -1
    while True:
        capped = F.col("weight") * unit > cap
        row = sources.agg(
            F.count_if(capped).alias("capped"),
            (F.sum("source_size") - F.sum(F.when(capped, cap).otherwise(0))).alias("left"),
            F.sum(F.when(~capped, F.col("weight"))).alias("weight"),
        ).first()
        if row["capped"] == n_capped or not row["weight"]:
            return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * unit))
        unit, n_capped = row["left"] / row["weight"], row["capped"]


def _last_pass(kinds: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each size make up the rest of one source's target."""
    kinds = kinds.sort_values("size", ascending=False)
    size, rows = kinds["size"].to_numpy(), kinds["rows"].to_numpy()
    rest = float(kinds["rest"].iloc[0])
    # The same share of every size, with what rounding leaves over carried to the next one.
    share = min(rest / float(size @ rows), 1.0)
    picked = np.diff(np.floor(np.cumsum(rows) * share + 0.5), prepend=0).astype(np.int64)
    gap = rest - float(size @ picked)
    while gap < 0:
        held = np.flatnonzero(picked)
        enough = held[size[held] >= -gap]
        # The smallest document that makes room, or else the largest.
        back = enough[-1] if len(enough) else held[0]
        picked[back] -= 1
        gap += size[back]
    for i in range(len(size)):
        more = min(int(rows[i] - picked[i]), int(gap // size[i]))
        picked[i] += more
        gap -= more * size[i]
    return pd.DataFrame({"position": kinds["position"], "size": size, "picked": picked})


def _pieces(schedule: tuple) -> list[tuple]:
    """The straight pieces of a schedule with its integral up to the start and end of each."""
    out, used = [], 0.0
    for (t, w), (until, w_after) in zip(schedule, schedule[1:]):
        after = used + (until - t) * (w + w_after) / 2
        out.append((t, until, w, (w_after - w) / (until - t), used, after))
        used = after
    return out


def _moment(used: F.Column) -> F.Column:
    """The moment at which the integral of the schedule reaches ``used``."""
    piece = F.coalesce(
        F.get(F.filter("pieces", lambda p: used <= p["used_after"]), F.lit(0)), F.element_at("pieces", -1)
    )
    rest = used - piece["used"]
    root = F.sqrt(F.greatest(piece["w"] * piece["w"] + 2 * piece["slope"] * rest, F.lit(0.0)))
    return F.least(piece["t"] + F.coalesce(F.try_divide(2 * rest, piece["w"] + root), F.lit(0.0)), piece["until"])

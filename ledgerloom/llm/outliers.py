"""Quality rules: fixed limits on a text, then a robust test for outliers among its peers.

Documents of one language and source are compared by a vector of transformed text
statistics.  Centre and covariance come from the three quarters of the documents that lie
closest together (minimum covariance determinant), so junk can't widen the norm it is
measured against.  Both are drawn towards those of the whole language, the more so the fewer
documents a source has, so no source's norm rests on a handful of texts alone.  Everything is
DataFrame expressions and aggregates.

There are as many norms as languages and sources, so they are sent to the documents, not the
documents to them: a language that holds most of the corpus stays spread over all tasks.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.rows import near, row_key, without
from ledgerloom.llm.storage import stored
from ledgerloom.llm.text_stats import add_text_stats

# The statistics, and the least spread each is given: differences that small don't count,
# however alike the rest of a source is.
SPREADS = {"length": 0.08, "symbols": 0.08, "lines": 0.15, "repeats": 0.15}
CORE = 0.75
# Makes the covariance of the closest 75% of a 4-dimensional normal sample that of the whole.
CORE_FACTOR = 1.49
# A chi-squared value with 4 degrees of freedom exceeds this in 5 of a million cases.
CUTOFF = 30.0
STEPS = 3
LANGUAGE = ["language"]
SOURCE = ["language", "peers"]
# The language's norm counts as much as this many documents of a source.
LANGUAGE_WEIGHT = 100


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, row_key, the text statistics, base_failed, distance, kept.

    ``base_failed``: fewer than 50 words, or over half the words in repeated three-word
    windows.  ``kept`` is false for those and for outliers.  Null and empty texts fail.  A null
    language or source is a value like any other.  ``row_key`` tells rows with one doc_id apart.
    Texts of any length are counted whole, and repeated rows are judged alike.
    """
    known = docs.select("doc_id", "text", "lang", "source", row_key(docs).alias("row_key"))
    counted = add_text_stats(known).drop("text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = stored(counted.withColumn("base_failed", failed), "text-stats")
    points = _with_group(counted.where("not base_failed"))
    norms = _source_norms(points)
    judged = _distances(points, near(norms, norms.count()), SOURCE).select(*counted.columns, "distance")
    judged = judged.unionByName(counted.where("base_failed"), allowMissingColumns=True)
    return judged.drop("lang", "source").withColumn("kept", F.coalesce(F.col("distance") <= CUTOFF, F.lit(False)))


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``judge_quality`` rejects."""
    rejected = judge_quality(docs).where("not kept").select("doc_id", "row_key").distinct()
    return without(docs, rejected)


def _with_group(counted: DataFrame) -> DataFrame:
    """Add the transformed statistics, the language and the group of peers."""
    per_word = {
        "length": F.log(F.col("word_chars") / F.col("n_words")),
        "symbols": F.sqrt(F.col("n_symbols") / F.col("n_words")),
        "lines": F.sqrt(F.col("n_dup_lines") / F.col("n_words")),
        "repeats": F.sqrt(F.col("n_repeat_words") / F.col("n_words")),
    }
    # Hashes of null and of no value are the same, so whether a value is null is hashed too.
    language, peers = (F.xxhash64(F.col(name).isNull(), name) for name in ("lang", "source"))
    return counted.withColumns(per_word | {"language": language, "peers": peers})


def _source_norms(points: DataFrame) -> DataFrame:
    """Norms of each language and source, drawn towards the language's."""
    return _robust_norms(points, SOURCE, _robust_norms(points, LANGUAGE))


def _robust_norms(points: DataFrame, group: list[str], wider: DataFrame | None = None) -> DataFrame:
    """Per group: centre (m_*), covariance of the core (c_*_*) and the triangular root of the whole's (r_*_*)."""
    medians = [F.percentile_approx(x, 0.5, 1000).cast("double").alias(f"m_{x}") for x in SPREADS]
    norms = stored(points.groupBy(*group).agg(*medians), "norms")
    n_groups = norms.count()
    for a, b in combinations_with_replacement(SPREADS, 2):
        norms = norms.withColumn(f"r_{b}_{a}", F.lit(SPREADS[a] if a == b else 0.0))
    for _ in range(STEPS):
        measured = _distances(points, near(norms, n_groups), group)
        core = measured.groupBy(*group).agg(F.percentile_approx("distance", CORE, 1000).alias("limit"))
        closest = measured.join(near(core, n_groups), group).where("distance <= limit")
        moments = closest.groupBy(*group).agg(F.count("*").alias("n"), *_moments())
        norms = stored(_roots(moments if wider is None else _drawn(moments, wider)), "norms")
    return norms


def _drawn(moments: DataFrame, wider: DataFrame) -> DataFrame:
    """Moments of the group's core together with LANGUAGE_WEIGHT documents spread like its language's core.

    The covariance of the two together includes how far apart their centres are, so a source
    unlike the rest of its language isn't rejected for that.
    """
    share = F.col("own.n") / (F.col("own.n") + LANGUAGE_WEIGHT)
    both = lambda name: share * F.col(f"own.{name}") + (1 - share) * F.col(f"wide.{name}")
    apart = lambda name: F.col(f"own.m_{name}") - F.col(f"wide.m_{name}")
    centre = [both(f"m_{x}").alias(f"m_{x}") for x in SPREADS]
    spread = [
        (both(f"c_{b}_{a}") + share * (1 - share) * apart(a) * apart(b)).alias(f"c_{b}_{a}")
        for a, b in combinations_with_replacement(SPREADS, 2)
    ]
    joined = moments.alias("own").join(wider.alias("wide"), F.col("own.language") == F.col("wide.language"))
    return joined.select(*[F.col(f"own.{name}") for name in SOURCE], *centre, *spread)


def _moments() -> list[F.Column]:
    means = [F.avg(x).alias(f"m_{x}") for x in SPREADS]
    return means + [F.covar_pop(a, b).alias(f"c_{b}_{a}") for a, b in combinations_with_replacement(SPREADS, 2)]


def _roots(moments: DataFrame) -> DataFrame:
    """Cholesky factor of each group's covariance, widened by the least spreads."""
    names = list(SPREADS)
    for j, column in enumerate(names):
        for i, row in enumerate(names[j:], j):
            value = F.col(f"c_{row}_{column}") * CORE_FACTOR + (SPREADS[row] ** 2 if i == j else 0.0)
            for earlier in names[:j]:
                value -= F.col(f"r_{row}_{earlier}") * F.col(f"r_{column}_{earlier}")
            root = F.sqrt(value) if i == j else value / F.col(f"r_{column}_{column}")
            moments = moments.withColumn(f"r_{row}_{column}", root)
    return moments


def _distances(points: DataFrame, norms: DataFrame, group: list[str]) -> DataFrame:
    """Add the squared Mahalanobis ``distance`` of each point from its peers' centre."""
    joined = points.join(norms, group)
    for i, row in enumerate(SPREADS):
        value = F.col(row) - F.col(f"m_{row}")
        for column in list(SPREADS)[:i]:
            value -= F.col(f"r_{row}_{column}") * F.col(f"z_{column}")
        joined = joined.withColumn(f"z_{row}", value / F.col(f"r_{row}_{row}"))
    total = sum((F.col(f"z_{name}") ** 2 for name in SPREADS), F.lit(0.0))
    return joined.select(*points.columns, total.alias("distance"))

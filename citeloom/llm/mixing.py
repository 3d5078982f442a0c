"""Weighted source mixing by hash-based sampling, using only built-in Spark functions.

Each source's target size is split into full passes and a remainder. The remainder is filled by documents
whose hash is below a threshold. To find it, sizes are aggregated by source and hash bucket, and only the
bucket where the cumulative size reaches the remainder is subdivided, until it holds one document. Documents
are never sorted, and the mix for a smaller budget is always a subset of the mix for a larger one.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeloom.llm.columns import WORD, join_lookup, temp_column_name, text_or_empty
from citeloom.operators.skew import number_rows
from citeloom.workspace import materialize, materialize_lookup, release

# Adds ``weight`` to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_HASH_BITS = 60
_BUCKET_BITS = 10


def word_count(text: str = "text") -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def fallback_key(docs: DataFrame, key: str = "doc_id", text: str = "text") -> Column:
    """Return ``text``, if present, as the identifier for rows with a null ``key``, and null for all other rows."""
    return (
        F.when(F.col(key).isNull(), F.col(text))
        if text in docs.columns
        else F.lit(None).cast("string")
    )


def explicit_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that uses ``weights`` for listed sources and ``default`` for all others."""
    cases = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def round_robin_weights(*cycle: float) -> Weighting:
    """Return a weighting that assigns the given weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(
            sources, [], [F.col("source").isNull(), "source"], "place"
        )
        weights = F.array(*(F.lit(float(weight)) for weight in cycle))
        return numbered.withColumn(
            "weight", weights[((F.col("place") - 1) % len(cycle)).cast("int")]
        ).drop("place")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    size: Column,
    weighting: Weighting,
    budgets: Sequence[float] = (1.0,),
    max_passes: float = 3,
    key: str = "doc_id",
    source: str = "source",
    seed: int = 0,
    text: str = "text",
) -> DataFrame:
    """Add ``source_size`` and, with one entry per budget, the source's ``targets`` and the row's ``copies``.

    Each budget is a fraction of the total ``size``, allocated to sources by weight. Targets are capped at
    ``max_passes`` times the source size, and any excess is redistributed to the other sources. Each source is
    sampled to within half a document of its target, and results are deterministic regardless of partitioning.
    A null source is treated as a separate source, a null size counts as 0, and sources with no size or weight
    are not sampled. Rows with duplicate keys are included or excluded together. Rows with a null key are hashed
    by ``text``, if that column exists. Documents are never truncated, however large. Empty input yields no rows.
    Other columns are preserved unless an output column has the same name.
    """
    doc_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), key, fallback_key(docs, key, text)), 64 - _HASH_BITS
    )
    doc_sizes = materialize(
        docs.select(
            F.col(source).alias("source"),
            doc_hash.alias("position"),
            F.coalesce(size, F.lit(0)).alias("size"),
        )
    )
    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = materialize(weighting(source_sizes))
    thresholds = _compute_hash_thresholds(
        doc_sizes, _compute_quotas(sources, budgets, max_passes)
    )
    quota = F.struct("budget", "target", "passes", "threshold", "source_size")
    plans = materialize_lookup(
        thresholds.groupBy("source").agg(
            F.sort_array(F.collect_list(quota)).alias("quotas")
        )
    )
    release(doc_sizes, source_sizes, sources, thresholds)

    plan_col = temp_column_name()
    quotas = F.col(plan_col)["quotas"]
    columns = {
        "source_size": quotas[0]["source_size"],
        "targets": quotas["target"],
        "copies": F.transform(
            quotas, lambda q: q["passes"] + (doc_hash < q["threshold"]).cast("long")
        ),
    }
    return (
        join_lookup(docs, plans, plan_col, source=F.col(source))
        .withColumns(columns)
        .drop(plan_col)
    )


def mix_sources(
    docs: DataFrame, size: Column, weighting: Weighting, budget: float = 1.0, **options
) -> DataFrame:
    """Return each row as many times as :func:`plan_mix` specifies, with a 1-based ``copy`` index."""
    key = options.pop("key", "doc_id")
    source = options.pop("source", "source")
    packed = docs.select(
        F.struct("*"),
        key,
        source,
        size,
        fallback_key(docs, key, options.pop("text", "text")),
    )
    packed = packed.toDF("document", "doc_id", "source", "size", "text")
    planned = plan_mix(packed, F.col("size"), weighting, [budget], **options).filter(
        F.col("copies")[0] > 0
    )
    exploded = planned.select(
        "document", F.explode(F.sequence(F.lit(1), F.col("copies")[0])).alias("copy")
    )
    return exploded.select(
        F.col("document").withField("copy", F.col("copy")).alias("document")
    ).select("document.*")


def _compute_quotas(
    sources: DataFrame, budgets: Sequence[float], max_passes: float
) -> DataFrame:
    """Compute the ``target`` per source and budget, split into full ``passes`` and a remainder (``wanted``)."""
    weight = F.col("weight")
    size_cap = F.col("source_size") * float(max_passes)
    total_size = sources.agg(F.sum("source_size")).first()[0] or 0
    scales = [
        _solve_size_per_weight(
            sources.filter(weight > 0), size_cap, budget * total_size
        )
        for budget in budgets
    ]
    targets = (
        F.when(weight > 0, F.least(weight * scale, size_cap)).otherwise(0.0)
        for scale in scales
    )
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    quotas = sources.select(
        "source",
        "source_size",
        F.posexplode(F.array(*targets)).alias("budget", "target"),
    )
    return quotas.withColumns(
        {"passes": passes, "wanted": F.col("target") - passes * F.col("source_size")}
    )


def _solve_size_per_weight(
    sources: DataFrame, size_cap: Column, budget: float
) -> float:
    """Find the size per unit of weight at which the capped targets sum to ``budget``, using water-filling."""
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= size_cap
        aggregates = F.sum(F.when(is_capped, size_cap)), F.sum(
            F.when(~is_capped, F.col("weight"))
        )
        capped_size, uncapped_weight = sources.agg(*aggregates).first()
        if (
            not uncapped_weight
            or (next_scale := (budget - (capped_size or 0)) / uncapped_weight) <= scale
        ):
            return scale
        scale = next_scale


def _compute_hash_thresholds(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Compute each quota's ``threshold``, refining it by ``_BUCKET_BITS`` bits per iteration while it is ``open``."""
    thresholds = materialize_lookup(
        quotas.withColumns(
            {"threshold": F.lit(0).cast("long"), "open": F.col("wanted") > 0}
        )
    )
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        if thresholds.filter("open").isEmpty():
            break
        previous = thresholds
        refined = _refine_boundary_buckets(doc_sizes, thresholds.filter("open"), shift)
        thresholds = materialize_lookup(
            thresholds.filter(~F.col("open")).unionByName(refined)
        )
        release(previous)
    return thresholds


def _refine_boundary_buckets(
    doc_sizes: DataFrame, thresholds: DataFrame, shift: int
) -> DataFrame:
    """Split each quota's boundary bucket and select the sub-bucket where the cumulative size reaches ``wanted``."""

    def clear_low_bits(hash_col: str, num_bits: int) -> Column:
        return F.shiftleft(F.shiftright(hash_col, num_bits), num_bits)

    bucket_start = clear_low_bits("position", shift + _BUCKET_BITS)
    histogram = (
        join_lookup(
            doc_sizes,
            thresholds,
            "quota",
            source=F.col("source"),
            threshold=bucket_start,
        )
        .filter(F.col("quota").isNotNull())
        .select("quota.*", "position", "size")
        .withColumn("threshold", clear_low_bits("position", shift))
        .groupBy(*thresholds.drop("open").columns)
        .agg(
            F.sum("size").alias("size"),
            (F.min("position") < F.max("position")).alias("open"),
        )
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("source", "budget").orderBy("threshold")
    )
    include_boundary_doc = ~F.col("open") & (2 * F.col("wanted") >= F.col("size"))
    return (
        histogram.withColumn(
            "wanted", F.col("wanted") - (cumulative_size - F.col("size"))
        )
        .filter((F.col("wanted") > 0) & (F.col("wanted") <= F.col("size")))
        .withColumn(
            "threshold",
            F.col("threshold") + F.when(include_boundary_doc, 1 << shift).otherwise(0),
        )
        .drop("size")
    )

"""Mix sources to target weights: full epochs first, then a quality-weighted sample without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    nullif,
    regexp_count,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from farelane.functions.numbers import nan_to_null
from farelane.llm.documents import WORD_PATTERN, text, unique_column_name
from farelane.operators.running import with_running_totals
from farelane.workspace import broadcast_if_small, materialize, steps

_LEAST_QUALITY, _MOST_QUALITY = 1e-30, 1e30
# Sampling keys are compared as fixed-point logarithms. Each prefix-sum block holds less than 1/2000 of its source.
_KEY_SCALE, _KEY_BLOCK = 2**50, 2**40


def prose_ratio() -> Column:
    """Return the fraction of characters that are letters or whitespace, as a simple quality weight."""
    return 1 - try_divide(regexp_count(text(), lit(r"[^\p{L}\s]")), length(text()))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` round-robin from ``cycle``, in code point order with null last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(lit([float(weight) for weight in cycle]), source_index % len(cycle))
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each document in a mix of ``budget`` times the corpus word count.

    ``weights`` has the columns ``source`` and ``weight``. The budget is allocated by weight, with each source capped
    at ``max_epochs`` times its word count and any excess redistributed to the others. A source's ``target`` is met
    with full epochs, then by sampling whole documents in Efraimidis-Spirakis order: ascending exponential keys divided
    by ``quality`` (default ``prose_ratio``), stopping at the document closest to the target. Also adds ``size`` (word
    count), ``source_size`` and ``taken`` (size times copies).

    Keys are hashes of ``seed``, ID and text, so results are deterministic and rows with the same ID and text are
    sampled together. Null is treated as a regular source. A source with no positive weight or no words is not
    sampled. A null text has size 0, and documents with a null, NaN or non-positive quality are sampled last.
    """
    plan_col = unique_column_name(docs, "plan")
    docs_with_plan, result_cols = _plan_sampling(
        docs, plan_col, weights, budget, max_epochs, quality, seed
    )
    return (
        docs_with_plan.withColumns(result_cols)
        .withColumn("taken", col("size") * col("copies"))
        .drop(plan_col)
    )


def build_mixed_corpus(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Repeat each input row, unchanged, for the number of ``copies`` that ``mix_sources`` assigns it."""
    plan_col = unique_column_name(docs, "plan")
    docs_with_plan, result_cols = _plan_sampling(
        docs, plan_col, weights, budget, max_epochs, quality, seed
    )
    return docs_with_plan.withColumn(
        plan_col, explode(array_repeat(lit(0), result_cols["copies"]))
    ).drop(plan_col)


def _plan_sampling(
    docs: DataFrame,
    plan_col: str,
    weights: DataFrame,
    budget: float,
    max_epochs: float,
    quality: Column | None,
    seed: int,
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the documents with their source's sampling plan in ``plan_col``, and the result column expressions.

    A plan is just an epoch count and a cutoff key, so texts are never shuffled or sorted.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative and max_epochs must be positive")
    size = regexp_count(text(), lit(WORD_PATTERN)).cast("long")
    key = _sampling_key(prose_ratio() if quality is None else quality, seed)
    with steps(docs.sparkSession, "mixing") as store:
        key_sizes = store(
            docs.groupBy("source", key.alias("key")).agg(F.sum(size).alias("size"))
        )
        targets = store(
            _allocate_source_targets(key_sizes, weights, budget, max_epochs)
        )
        running_sizes = with_running_totals(
            key_sizes, ["source"], "key", _KEY_BLOCK, {"size": F.sum}
        )
        is_sampled = col("running_size") - col("size") / 2 < expr(
            "plan.target - plan.epochs * plan.source_size"
        )
        cutoff_key = F.max(when(is_sampled, col("key")))
        plans = (
            _join_sampling_plan(running_sizes, targets, "plan")
            .groupBy("plan")
            .agg(cutoff_key.alias("last"))
        )
        plans = materialize(plans.select("plan.*", "last"), "mixing-plans")

    plan = col(plan_col)
    copies = plan["epochs"] + when(key <= plan["last"], 1).otherwise(0)
    result_cols = {
        "size": size,
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies.cast("int"),
    }
    return _join_sampling_plan(docs, plans, plan_col), result_cols


def _join_sampling_plan(df: DataFrame, plans: DataFrame, plan_col: str) -> DataFrame:
    plans = broadcast_if_small(plans).select(struct(*plans.columns).alias(plan_col))
    return df.join(plans, col("source").eqNullSafe(col(plan_col)["source"]))


def _sampling_key(quality: Column, seed: int) -> Column:
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", text()), 12) + 0.5
    ) / 2**52
    weight = least(
        greatest(nan_to_null(quality.cast("double")), lit(_LEAST_QUALITY)),
        lit(_MOST_QUALITY),
    )
    return floor(log(-log(uniform) / weight) * _KEY_SCALE)


def _allocate_source_targets(
    key_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` and full ``epochs`` by water-filling over one row per source.

    Sources reach their caps in ascending order of cap / weight. For each source, assuming all earlier ones are capped
    gives a candidate level (words per unit of weight) for the rest. The true level is the maximum candidate.
    """
    combined = key_sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    valid_weight = when(col("weight").between(0, 1e300), nullif(col("weight"), lit(0)))
    sources = combined.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(valid_weight).alias("weight")
    )
    source_size = col("source_size")
    weight = col("weight")
    cap = when(weight.isNotNull(), source_size * float(max_epochs)).otherwise(0.0)

    global_window = Window.partitionBy()
    fill_window = Window.orderBy(cap / weight, "source")
    capped_size = coalesce(
        F.sum(cap).over(fill_window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    remaining_weight = F.sum(weight).over(
        Window.orderBy(desc(cap / weight), desc("source"))
    )
    return (
        sources.where(source_size.isNotNull())
        .withColumn(
            "level",
            (F.sum(source_size).over(global_window) * budget - capped_size)
            / remaining_weight,
        )
        .withColumn("target", least(cap, F.max("level").over(global_window) * weight))
        .withColumn(
            "epochs", coalesce(floor(try_divide("target", source_size)), lit(0))
        )
        .select("source", "source_size", "target", "epochs")
    )

"""Mix sources to target weights without repeating any of them too often, with built-in SQL alone.

A plan has one row per source: how many whole epochs the mix takes, and a cutoff for the fractional one.
It is made from the documents' sizes and stays a table, so sources may be as many as hosts. Applying it
is one join, and a large source never has to meet in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, least, lit, when

from trackloom.llm.texts import WORD_COUNT_EXPR
from trackloom.operators.running_totals import with_running_totals
from trackloom.operators.skew import skew_join
from trackloom.sources.scratch import (
    freeing_its_steps,
    materialize,
    materialize_and_measure,
)

# A source as a key that is never null, and that sorts by code point with the null source last.
_SOURCE_KEY = "coalesce('0' || source, '1') AS source_key"

SAMPLING_HASH_BITS = 60
CELLS_PER_SOURCE = 1024


def _sampling_hash(seed: int | str) -> str:
    return f"shiftrightunsigned(xxhash64(bigint({seed}), doc_id), {64 - SAMPLING_HASH_BITS})"


def document_sizes(docs: DataFrame) -> DataFrame:
    """A stored table of each row's `doc_id`, `source` and `size` in words. A null text has none."""
    return materialize(
        docs.selectExpr("doc_id", "source", f"{WORD_COUNT_EXPR} AS size")
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """A `weight` per `source`, taken from `cycle` in turn. Sources go by code point, with null last."""
    sources = docs.selectExpr("source", _SOURCE_KEY).distinct()
    weight = get(
        lit([float(weight) for weight in cycle]),
        ((col("place") - 1) % len(cycle)).cast("int"),
    )
    return with_running_totals(sources, [], ["source_key"], place="1").select(
        "source", weight.alias("weight")
    )


def _compute_size_per_weight(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> float:
    """The size per unit of weight that every source gets, unless that is beyond its cap.

    Each pass clamps the sources that the level so far would overfill and shares the rest of the budget
    among the others. The level only rises, and stops when no further source is clamped.
    """
    level = 0.0
    while True:
        clamped = col("source_size") * max_epochs <= col("weight") * level
        total_size, clamped_size, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(clamped, col("source_size")).otherwise(0)),
            # Decimals add up to the same sum in any order.
            F.sum(when(~clamped, col("weight").cast("decimal(38, 18)"))),
        ).first()
        if not open_weight:
            return level
        raised = (budget_share * total_size - max_epochs * clamped_size) / float(
            open_weight
        )
        if raised <= level:
            return level
        level = raised


def _find_sampling_cutoffs(draws: DataFrame, quotas: DataFrame) -> DataFrame:
    """Per source, the `cutoff` such that the sizes of the draws up to it come nearest to its `quota`.

    Instead of sorting a source, each pass sums its sizes in a bounded number of cells and keeps only the
    cell in which the quota runs out, until that holds a single draw.
    """
    ranges = quotas.selectExpr(
        "source_key", "quota", "0L AS low", f"{2**SAMPLING_HASH_BITS - 1} AS high"
    )
    unsettled = True
    cell = expr(f"(draw - low) div ((high - low) div {CELLS_PER_SOURCE} + 1)")
    while unsettled:
        cells = (
            skew_join(draws, ranges, ["source_key"])
            .filter("draw BETWEEN low AND high")
            .groupBy("source_key", "quota", cell)
            .agg(
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
                F.sum("size").alias("cell_size"),
            )
            .withColumn(
                "reached",
                F.sum("cell_size").over(
                    Window.partitionBy("source_key").orderBy("low")
                ),
            )
            .selectExpr(
                "source_key",
                "quota - (reached - cell_size) AS quota",
                "low",
                "high",
                "cell_size",
            )
        )
        ranges, unsettled = materialize_and_measure(
            cells.filter("quota BETWEEN 1 AND cell_size"), "any(low < high)"
        )
    return ranges.selectExpr(
        "source_key", "if(2 * quota >= cell_size, low, low - 1) AS cutoff"
    )


@freeing_its_steps
def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Per `source`: its `source_size`, `weight` and `target`, and the `epochs`, `cutoff` and `seed` that reach it.

    `sizes` has `doc_id`, `source` and `size` in any whole unit; `weights` has `source` and `weight`. The sources
    share `budget_share` times all sizes by weight. A target stops at `max_epochs` times its source's size, and
    the excess goes to the others by weight. If all are at their caps, the mix is smaller than its budget.

    The null source is a source like any other. A null size counts as 0, as does a weight that is missing, null
    or negative. Of several weights for one source the greatest counts. Other columns are ignored.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    sizes = sizes.selectExpr("doc_id", "source", "bigint(greatest(size, 0)) AS size")
    sources = materialize(
        sizes.unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            expr("sum(size) AS source_size"),
            expr("double(greatest(max(weight), 0)) AS weight"),
        )
        .filter("source_size IS NOT NULL")
        .selectExpr("*", _SOURCE_KEY)
    )
    level = _compute_size_per_weight(sources, budget_share, max_epochs)
    targets = sources.withColumn(
        "target", least(col("weight") * level, col("source_size") * float(max_epochs))
    )
    targets = targets.selectExpr(
        "*", "int(target / greatest(source_size, 1)) AS epochs"
    )

    quotas = targets.selectExpr(
        "source_key", "bigint(round(target - epochs * source_size)) AS quota"
    )
    cutoffs = _find_sampling_cutoffs(
        sizes.selectExpr(_SOURCE_KEY, f"{_sampling_hash(seed)} AS draw", "size"),
        quotas.filter("quota > 0"),
    )
    plan = targets.join(cutoffs, "source_key", "left").fillna({"cutoff": -1})
    return materialize(plan.drop("source_key").withColumn("seed", lit(seed)))


def _join_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Each row as the struct `doc`, in which no name can clash, with its source's plan and its `copies`."""
    keyed = docs.selectExpr("struct(*) AS doc", "doc_id", _SOURCE_KEY)
    joined = skew_join(keyed, plan.selectExpr("*", _SOURCE_KEY), ["source_key"], "left")
    return joined.selectExpr(
        "*", f"coalesce(epochs + int({_sampling_hash('seed')} <= cutoff), 0) AS copies"
    )


def with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """`docs` with `source_size`, `target` and `copies`, the number of times that the mix takes the row.

    A row is taken once per whole epoch of its source, and once more if the seeded draw of its `doc_id` is within
    the cutoff. Documents are never cut, so a source misses its target by at most half a document and a rounding.
    Rows with the same id, null included, are drawn together. A source that is not in the plan gets no copies.
    Other columns pass through; those with the names of the new ones are replaced.
    """
    doc = col("doc")
    for name in ("source_size", "target", "copies"):
        doc = doc.withField(name, col(name))
    return _join_mix_plan(docs, plan).select(doc.alias("doc")).select("doc.*")


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mix itself: every row of `docs`, unchanged, as often as `with_copies` says."""
    return (
        _join_mix_plan(docs, plan)
        .selectExpr("doc", "explode(array_repeat(true, copies))")
        .select("doc.*")
    )

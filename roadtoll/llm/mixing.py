"""Mixing a corpus to target weights by hierarchical token budgets, with built-in functions only."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.operators.joins import broadcast_if_small
from roadtoll.operators.ranking import exclusive_running_sum
from roadtoll.sources.scratch import materialize


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: siblings are the values of `column`, with their `weights` or else `other_weight`."""

    column: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0

    def weight_of(self, value: Column) -> Column:
        listed = (
            F.when(value == name, float(weight))
            for name, weight in self.weights.items()
        )
        return F.coalesce(*listed, F.lit(float(self.other_weight)))


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    tokens: Column | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The rows that make up the mixture, once for each `epoch` (from 0) that takes them, with their `n_tokens`.

    The budget is `budget_share` times the tokens of the corpus, which are its words unless `tokens` counts them.
    It is divided down the `levels` as in `leaf_budgets`. A leaf then goes through its documents epoch after epoch,
    each time in another order given by `seed`, until its budget is reached; the last document may overshoot it.
    Only sizes are shuffled, and the texts too only if the leaves are too many to broadcast.

    Null is a value like any other, at a level and as a key. A text counts whole, however long; a null or empty one
    has no tokens and is drawn like the others, but a leaf without tokens gives nothing. Rows equal in key and text
    tie, and are taken or left together. Columns of the two names are replaced, and no rows give no rows.
    """
    if not levels or budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "Mixing needs a level, a budget_share of at least 0 and max_epochs of at least 1"
        )
    n_tokens = F.greatest(
        F.regexp_count(text, F.lit(r"\S+")) if tokens is None else tokens, F.lit(0)
    ).cast("long")
    described = docs.select(
        F.struct("*").alias("row"),
        F.array(*(_as_column(level.column).cast("string") for level in levels)).alias(
            "leaf"
        ),
        F.xxhash64(F.lit(seed), key, text).alias("identity"),
        n_tokens.alias("n_tokens"),
    )
    sizes = materialize(described.drop("row"), "sizes")
    supplies = sizes.groupBy("leaf").agg(
        F.sum("n_tokens").alias("supply"), F.count("*").alias("n_docs")
    )
    supplies = materialize(supplies, "supplies")
    budget = round(budget_share * (supplies.agg(F.sum("supply")).first()[0] or 0))
    plan = supplies.join(
        allocate_leaf_budgets(supplies, levels, budget, max_epochs), "leaf"
    ).withColumns(
        {
            "whole_epochs": F.expr("budget div supply"),
            "remainder": F.col("budget") % F.col("supply"),
        }
    )
    plan = materialize(plan, "budgets")
    plan = materialize(
        plan.join(_find_sampling_cutoffs(sizes, plan), "leaf", "left"), "mixing-plan"
    )

    n_epochs = F.col("whole_epochs") + F.when(
        _sampling_key() <= F.col("last_draw"), 1
    ).otherwise(0)
    own = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("epoch", "n_tokens")
    ]
    return (
        described.join(broadcast_if_small(plan), "leaf")
        .filter(n_epochs > 0)
        .select(
            *own,
            F.explode(F.sequence(F.lit(0), n_epochs.cast("int") - 1)).alias("epoch"),
            "n_tokens"
        )
    )


def allocate_leaf_budgets(
    supplies: DataFrame, levels: Sequence[MixtureLevel], budget: int, max_epochs: int
) -> DataFrame:
    """The `budget` of each `leaf`, a list of one value per level, that has a weight and a `supply` of tokens.

    A node divides its budget among its children by weight. None gets more than the leaves below it can give in
    `max_epochs`; what it lacks goes to its siblings, and only what they cannot make up either is a shortage of the
    parent. If the whole tree falls short, every leaf gives all it can.
    """
    least_weight = F.array_min(
        F.array(
            *(
                level.weight_of(F.col("leaf")[depth])
                for depth, level in enumerate(levels)
            )
        )
    )
    leaves = supplies.filter((F.col("supply") > 0) & (least_weight > 0))
    siblings = Window.partitionBy("parent")
    plenty = F.col("capacity") / F.col("weight")
    # Tokens per unit of weight if all scarcer siblings give what they have. The true rate is the highest of these.
    unspent = F.col("budget") - exclusive_running_sum(
        "capacity", siblings.orderBy(plenty, "node")
    )
    rate = unspent / F.sum("weight").over(
        siblings.orderBy(F.desc(plenty), F.desc("node"))
    )

    budgets = None
    for depth, level in enumerate(levels):
        nodes = leaves.groupBy(F.slice("leaf", 1, depth + 1).alias("node"))
        nodes = nodes.agg((F.sum("supply") * max_epochs).alias("capacity"))
        nodes = nodes.withColumn("parent", F.slice("node", 1, depth))
        if budgets is None:
            nodes = nodes.withColumn("budget", F.lit(budget))
        else:
            nodes = nodes.join(budgets.toDF("parent", "budget"), "parent")
        nodes = nodes.withColumn(
            "weight", level.weight_of(F.col("node")[depth])
        ).withColumn("rate", rate)
        share = F.round(
            F.least("capacity", F.max("rate").over(siblings) * F.col("weight"))
        ).cast("long")
        budgets = nodes.select(F.col("node").alias("leaf"), share.alias("budget"))
    return budgets


def _as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _sampling_key() -> Column:
    """A document's place in the order of its leaf's last, partial epoch."""
    return F.xxhash64("whole_epochs", "identity")


def _find_sampling_cutoffs(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Per `leaf`, the `last_draw`: that of the document with which its partial epoch reaches the `remainder`.

    The draws of a leaf of n documents are cut into sqrt(n) ranges. The range is found from their totals and the
    document within that range, so no window sees more than about sqrt(n) rows.
    """

    def reaching(rows: DataFrame, step: str) -> DataFrame:
        totals = rows.groupBy("leaf", "remainder", step).agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        left = F.col("remainder") - exclusive_running_sum(
            "n_tokens", Window.partitionBy("leaf").orderBy(step)
        )
        reaches = F.col("remainder").between(1, F.col("n_tokens"))
        return totals.withColumn("remainder", left).filter(reaches).drop("n_tokens")

    drawn = sizes.join(
        broadcast_if_small(plan.filter(F.col("remainder") > 0)), "leaf"
    ).withColumn("draw", _sampling_key())
    drawn = drawn.withColumn(
        "range", F.floor(F.col("draw") / 2.0**64 * F.sqrt("n_docs"))
    )
    last_ranges = broadcast_if_small(
        materialize(reaching(drawn, "range"), "last-ranges")
    )
    last = reaching(
        drawn.drop("remainder").join(last_ranges, ["leaf", "range"]), "draw"
    )
    return last.select("leaf", F.col("draw").alias("last_draw"))

"""Mix sources to target weights with hierarchical token budgets, using only DataFrame operations.

Documents are grouped into a hierarchy, such as domain, language and source. Each node's budget is
allocated to its children by weight. Budget that exceeds a child's capacity is redistributed to its
siblings first, and to its parent's siblings only when they are all at capacity. Each leaf then
samples its documents epoch by epoch, in a seeded order, until its budget is exhausted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    desc,
    floor,
    least,
    lit,
    map_from_arrays,
    nullif,
    regexp_count,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tillcast.functions.columns import explode_range, named, quoted
from tillcast.sources.scratch import ScratchFolder, materialize_to_parquet

# Radix selection of each leaf's cutoff: the first three passes each narrow the search to one of 256
# sort key ranges, and the fourth finds the exact key among the few remaining candidates.
_RANGE_SHIFTS = (56, 48, 40, 0)


def word_count(text: str = "text") -> Column:
    """Count words separated by ASCII whitespace, as a proxy for token count before encoding."""
    return regexp_count(quoted(text), lit(r"\S+"))


def map_lookup(key: Column, mapping: Mapping, default: object) -> Column:
    """Return `mapping[key]`, or `default` if the key is missing or null."""
    if not mapping:
        return lit(default)
    entries = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(try_element_at(entries, key), lit(default))


@dataclass(frozen=True)
class Level:
    """A hierarchy level: the column or expression that names its nodes, and their weights.

    Weights are relative among siblings. Unlisted and null names get `default_weight`.
    """

    name: str | Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= w < float("inf") for w in (self.default_weight, *self.weights.values())
        ):
            raise ValueError("Weights must be finite and not negative")

    @property
    def column(self) -> Column:
        return (named(self.name) if isinstance(self.name, str) else self.name).cast(
            "string"
        )


@dataclass(frozen=True)
class Mixture:
    """A mixture of `total_tokens` (default: the corpus size) over at most `max_epochs` epochs.

    Null is a valid node name. Documents without tokens, such as null or empty texts, are never
    sampled, and documents are never truncated. Rows in a leaf that tie on the sort key because of
    duplicate or null ids are sampled together. Empty input produces an empty mixture.
    """

    levels: Sequence[Level]
    total_tokens: int | None = None
    max_epochs: float = 1.0
    seed: int = 0

    def draw(
        self, docs: DataFrame, tokens: Column, doc_id: str = "doc_id"
    ) -> DataFrame:
        """Return one row per document for each zero-based `epoch` in which it is sampled.

        Documents are sampled in order while their leaf has budget remaining, so a leaf exceeds its
        budget by less than one document. The result is independent of partitioning and row order.
        Only the final epoch needs a cutoff, which is found by aggregation without sorting any
        leaf. All input columns are preserved, except that an existing `epoch` is replaced.
        """
        keys = [*self._keys(tokens), named(doc_id).alias("id")]
        scratch = ScratchFolder(docs.sparkSession, "mixing")
        token_counts = scratch.table(docs.select(*keys)).filter("tokens > 0")
        cutoffs = materialize_to_parquet(
            self._cutoffs(
                token_counts, scratch.table(self._budgets(token_counts)), scratch
            )
        )
        scratch.release()

        in_last_epoch = coalesce(self._turn() <= col("last_turn"), lit(False))
        n_epochs = when(
            col("tokens") > 0, col("full_epochs") + in_last_epoch.cast("int")
        )
        return (
            docs.select(
                *keys, struct(*map(named, docs.drop("epoch").columns)).alias("row")
            )
            .join(cutoffs, "path")
            .select("row.*", explode_range(nullif(n_epochs, lit(0))).alias("epoch"))
        )

    def budgets(self, docs: DataFrame, tokens: Column) -> DataFrame:
        """Return each leaf's `path` of node names, `available` token count and `budget`."""
        return self._budgets(docs.select(*self._keys(tokens)).filter("tokens > 0"))

    def _keys(self, tokens: Column) -> list[Column]:
        path = array(*(level.column for level in self.levels))
        return [path.alias("path"), tokens.cast("long").alias("tokens")]

    def _turn(self) -> Column:
        """Return a document's seeded sort key for its leaf's final, partial epoch."""
        return xxhash64(lit(self.seed), "full_epochs", "id")

    def _weight(self, depth: int) -> Column:
        level = self.levels[depth]
        weights = {name: float(weight) for name, weight in level.weights.items()}
        return map_lookup(col("path")[depth], weights, float(level.default_weight))

    def _budgets(self, token_counts: DataFrame) -> DataFrame:
        depths = range(len(self.levels))
        leaves = materialize_to_parquet(
            token_counts.groupBy("path").agg(F.sum("tokens").alias("available"))
        )
        has_positive_weight = array_min(array(*map(self._weight, depths))) > 0
        capacity = when(
            has_positive_weight, floor(col("available") * self.max_epochs)
        ).otherwise(0)

        def group_at_depth(depth: int) -> GroupedData:
            return leaves.groupBy(F.slice("path", 1, depth).alias("path"))

        total = (
            F.sum("available") if self.total_tokens is None else lit(self.total_tokens)
        )
        allocations = group_at_depth(0).agg(
            least(total, F.sum(capacity)).alias("budget")
        )
        for depth in depths:
            children = (
                group_at_depth(depth + 1)
                .agg(F.sum(capacity).alias("capacity"))
                .filter("capacity > 0")
                .withColumns(
                    {"weight": self._weight(depth), "parent": F.slice("path", 1, depth)}
                )
            )
            parents = allocations.selectExpr("path AS parent", "budget AS shared")
            allocations = _allocate_budgets(children.join(parents, "parent"))
        return leaves.join(allocations, "path", "left").fillna(0, "budget")

    def _cutoffs(
        self, token_counts: DataFrame, budgets: DataFrame, scratch: ScratchFolder
    ) -> DataFrame:
        """Return each leaf's `full_epochs` and the `last_turn` cutoff of any partial epoch."""
        epochs = budgets.selectExpr(
            "path",
            "int(budget DIV available) AS full_epochs",
            "budget % available AS wanted",
        )
        # Candidates are the documents in the sort key range that contains the leaf's cutoff, and
        # `wanted` is the number of tokens the leaf still needs from that range.
        candidates = token_counts.join(epochs.filter("wanted > 0"), "path").withColumn(
            "turn", self._turn()
        )
        preceding_tokens = F.sum("held").over(
            Window.partitionBy("path").orderBy("range")
        ) - col("held")
        for shift in _RANGE_SHIFTS:
            with_ranges = candidates.withColumn("range", shiftright("turn", shift))
            cutoff_ranges = scratch.table(
                with_ranges.groupBy("path", "wanted", "range")
                .agg(F.sum("tokens").alias("held"))
                .withColumn("wanted", col("wanted") - preceding_tokens)
                .filter("wanted BETWEEN 1 AND held")
                .drop("held")
            )
            if shift:
                candidates = scratch.table(
                    with_ranges.drop("wanted").join(cutoff_ranges, ["path", "range"])
                )
        cutoff_keys = cutoff_ranges.selectExpr("path", "range AS last_turn")
        return epochs.select("path", "full_epochs").join(cutoff_keys, "path", "left")


def _allocate_budgets(children: DataFrame) -> DataFrame:
    """Allocate each parent's budget among its children by weighted water-filling.

    Each child gets `min(capacity, rate * weight)`, at the rate that exhausts the parent's budget.
    Children saturate in order of capacity / weight. Each child's candidate rate assumes that
    exactly the preceding children are saturated. A wrong assumption underestimates the rate, so
    the correct rate is the maximum candidate.
    """
    parent_window = Window.partitionBy("parent")
    ascending_window = parent_window.orderBy(col("capacity") / col("weight"), "path")
    cumulative_window = ascending_window.rowsBetween(Window.unboundedPreceding, 0)
    descending_window = parent_window.orderBy(
        desc(col("capacity") / col("weight")), desc("path")
    )
    remaining_budget = (
        col("shared") - F.sum("capacity").over(cumulative_window) + col("capacity")
    )
    candidate_rate = remaining_budget / F.sum("weight").over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )

    # Round shares down, then distribute the remainder to the first children with spare capacity.
    share = least("capacity", floor(F.max("guess").over(parent_window) * col("weight")))
    max_extra = least(col("capacity") - col("share"), lit(1))
    gets_extra_token = F.sum(max_extra).over(cumulative_window) <= col(
        "shared"
    ) - F.sum("share").over(parent_window)
    budget = col("share") + when(gets_extra_token, max_extra).otherwise(0)
    shares = children.withColumn("guess", candidate_rate).withColumn("share", share)
    return shares.select("path", budget.alias("budget"))

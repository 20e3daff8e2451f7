import random
import re
from collections import Counter, defaultdict
from itertools import count

import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, create_docs_df, stored
from tests.support import collect_tuples
from tillcast.llm.jobs import mixed_documents
from tillcast.llm.mixing import Level, Mixture, word_count
from tillcast.llm.settings import DOMAIN_WEIGHTS, SOURCE_DOMAINS
from tillcast.session import create_small_dataframe

SIZED_DOCS_SCHEMA = "doc_id long, domain string, source string, n long"


def water_fill(budget, capacities, weights):
    """Allocate `budget` by weight, redistributing the excess from groups that reach capacity."""
    shares, unsaturated = {}, set(capacities)
    while unsaturated:
        rate = (budget - sum(shares.values())) / sum(
            weights[name] for name in unsaturated
        )
        if not (
            saturated := {
                name for name in unsaturated if capacities[name] <= rate * weights[name]
            }
        ):
            return shares | {name: rate * weights[name] for name in unsaturated}
        shares |= {name: capacities[name] for name in saturated}
        unsaturated -= saturated
    return shares


def collect_budgets(mixture, docs_df):
    return {
        tuple(row.path): row.budget
        for row in mixture.budgets(docs_df, col("n")).collect()
    }


@pytest.mark.parametrize(
    ("sibling", "expected"), [(1000, [10, 290, 300, 0]), (40, [10, 40, 550, 0])]
)
def test_unused_budget_is_redistributed_to_siblings_before_ancestors(
    spark, sibling, expected
):
    rows = [
        (0, "a", "scarce", 10),
        (1, "a", "sibling", sibling),
        (2, "b", "x", 1000),
        (3, "c", "x", 9),
    ]
    mixture = Mixture([Level("domain", {"c": 0}), Level("source")], total_tokens=600)
    budgets = collect_budgets(
        mixture, create_small_dataframe(spark, rows, SIZED_DOCS_SCHEMA)
    )
    assert [budgets[row[1:3]] for row in rows] == expected


def test_budgets_match_water_filling_and_sum_to_total(spark):
    rng = random.Random(0)
    weights = {name: rng.uniform(0.1, 3) for name in "abcdefuvwxyz"}
    sizes = {
        (d, s): int(rng.lognormvariate(7, 2)) + 1 for d in "abcdef" for s in "uvwxyz"
    }
    docs_df = create_small_dataframe(
        spark, [(0, *path, n) for path, n in sizes.items()], SIZED_DOCS_SCHEMA
    )
    mixture = Mixture(
        [Level("domain", weights), Level("source", weights)], max_epochs=2
    )
    budgets = collect_budgets(mixture, docs_df)
    total = sum(sizes.values())
    assert sum(budgets.values()) == total
    capacities = {d: {s: 2 * sizes[d, s] for s in "uvwxyz"} for d in "abcdef"}
    domain_budgets = water_fill(
        total,
        {d: sum(by_source.values()) for d, by_source in capacities.items()},
        weights,
    )
    for domain, budget in domain_budgets.items():
        for source, share in water_fill(budget, capacities[domain], weights).items():
            assert budgets[domain, source] == pytest.approx(share, abs=2)


def test_leaf_sample_is_prefix_of_seeded_epoch_shuffles(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id",
        "if(id % 10 < 8, 'hot', nullif(string(id % 10), '9')) AS domain",
        "string(id % 7 DIV 6) AS source",
        "pmod(hash(id), 50) + if(id = 8, 100000, 1) AS n",
    )
    mixture = Mixture(
        [Level("domain"), Level("source", {"1": 2})], max_epochs=3.5, seed=4
    )
    sort_keys = array(*(xxhash64(lit(4), lit(epoch), "doc_id") for epoch in range(4)))
    rows_by_leaf = defaultdict(list)
    for row in docs_df.withColumn("turns", sort_keys).collect():
        rows_by_leaf[row.domain, row.source].append(row)

    expected = []
    for path, budget in collect_budgets(mixture, docs_df).items():
        stream = (
            (row, e)
            for e in count()
            for row in sorted(rows_by_leaf[path], key=lambda r: r.turns[e])
        )
        while budget > 0:
            row, epoch = next(stream)
            expected.append((row.doc_id, epoch))
            budget -= row.n
    sampled_df = mixture.draw(docs_df.repartition(5), col("n"))
    assert collect_tuples(sampled_df.select("doc_id", "epoch")) == sorted(expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2, 3}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = (
        [(1, "a", "x", 5)] * 2
        + [(None, "b", None, 5)] * 2
        + [(2, "b", None, None), (3, "c", "x", 0)]
    )
    conflicting_columns = {
        name: lit("kept") for name in ("path", "tokens", "id", "row", "epoch", "a.b")
    }
    docs_df = create_small_dataframe(spark, rows, SIZED_DOCS_SCHEMA).withColumns(
        conflicting_columns
    )
    sampled_df = Mixture([Level("domain"), Level("source")], total_tokens=4).draw(
        docs_df, col("n")
    )
    assert collect_tuples(sampled_df) == [
        (*row, *["kept"] * 5, 0) for row in (*rows[2:4], *rows[:2])
    ]


def test_empty_input_produces_empty_sample(spark):
    assert (
        Mixture([Level("source")], 10)
        .draw(create_small_dataframe(spark, [], SIZED_DOCS_SCHEMA), col("n"))
        .count()
        == 0
    )


def test_word_count_splits_on_ascii_whitespace(spark):
    rows = collect_sorted(
        create_docs_df(spark, EDGE_CASE_TEXTS[1:]).withColumn("n", word_count())
    )
    assert all(
        row["n"] == len(re.findall(r"[^\x20\x09-\x0d]+", row["text"])) for row in rows
    )


def test_job_matches_domain_weights_without_python_udfs(spark, medium_dir):
    mixed_df = mixed_documents(spark, medium_dir)
    assert not re.search(
        "Python|Arrow", mixed_df._jdf.queryExecution().executedPlan().toString()
    )
    tokens_by_domain = Counter()
    for row in collect_sorted(mixed_df):
        tokens_by_domain[SOURCE_DOMAINS.get(row["source"], "web")] += row["n_tokens"]
    total = sum(len(doc["text"].split()) for doc in stored(medium_dir, "documents"))
    for domain, weight in DOMAIN_WEIGHTS.items():
        assert weight * total - 1 <= tokens_by_domain[domain] <= (weight + 0.06) * total

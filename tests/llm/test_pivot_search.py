import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import lit

from tests.llm.corpus import stored, write_table
from tests.support import collect_tuples
from tillcast.llm.jobs import nearest_embeddings
from tillcast.llm.pivot_search import PivotIndex, PivotTable
from tillcast.session import create_small_dataframe


def brute_force_top_k(queries, rows, k):
    results = []
    for query_id, query in sorted(queries):
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), key)
            for key, vector in rows
            if key != query_id
        ]
        results += [
            (query_id, rank, key, -s)
            for rank, (s, key) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


@given(
    arrays(np.int64, (150, 3), elements=st.integers(-3, 3)),
    st.integers(1, 8),
    st.integers(1, 80),
)
def test_pivot_table_matches_brute_force_with_ties(vectors, n_pivots, k):
    ids, scores, _ = PivotTable.of(np.arange(150), vectors, n_pivots).top(
        0, vectors[0], k
    )
    rows = list(enumerate(vectors.tolist()))
    assert list(zip(ids, scores)) == [
        row[2:] for row in brute_force_top_k(rows[:1], rows, k)
    ]


def test_pivots_prune_most_candidates_on_clustered_data():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(20, 64)).repeat(200, axis=0) + rng.normal(
        0, 0.1, (4000, 64)
    )
    table = PivotTable.of(np.arange(4000), vectors, 32)
    for query_id in range(0, 4000, 400):
        ids, _, n_scored = table.top(query_id, vectors[query_id], 5)
        assert (
            ids.tolist()
            == [i for i in (-vectors @ vectors[query_id]).argsort() if i != query_id][
                :5
            ]
        )
        assert n_scored < 400


def test_raises_when_scores_could_overflow():
    vectors = np.array([[2**40], [2**40]])
    with pytest.raises(OverflowError):
        PivotTable.of(np.arange(2), vectors, 2).top(0, vectors[0], 1)


@pytest.mark.parametrize("component", ["long", "double"])
def test_multi_block_search_handles_ragged_duplicate_and_invalid_rows(spark, component):
    rng = np.random.default_rng(1)
    rows = [
        (key, rng.integers(-4, 5, rng.integers(0, 5)).tolist())
        for key in range(-20, 200)
    ]
    rows += [(key, [4, 4, 4, 4]) for key in range(200, 300)] + rows[:30]
    invalid_rows = [(None, [9]), (300, None), (301, [9, None])]
    vectors_df = create_small_dataframe(
        spark, rows + invalid_rows, f"key long, v array<{component}>"
    )
    vectors_df = vectors_df.withColumns(
        {name: lit("clash") for name in ("id", "vector", "block", "score")}
    )
    index = PivotIndex.build(vectors_df, "key", "v", n_pivots=4, block_rows=20)
    results_df = index.search(
        vectors_df.filter("key % 7 = 0"), "key", "v", k=3, block_queries=20
    )
    assert collect_tuples(results_df) == brute_force_top_k(
        [row for row in dict(rows).items() if row[0] % 7 == 0], rows, 3
    )


def test_job_matches_brute_force(spark, medium_dir):
    embeddings = stored(medium_dir, "embeddings")
    rows = [
        (e["vec_id"], [int(np.floor(256 * x)) for x in e["embedding"]])
        for e in embeddings
    ]
    queries = [row for row in rows if row[0] % 50 == 0]
    assert collect_tuples(nearest_embeddings(spark, medium_dir)) == brute_force_top_k(
        queries, rows, 5
    )


def test_job_skips_non_finite_vectors_and_may_return_fewer_than_k(spark, tmp_path):
    vectors = [[0.5], [-0.001], [np.nan], [np.inf], [-np.inf], [None], None]
    embedding = pa.array(vectors, pa.list_(pa.float32()))
    data_dir = write_table(
        tmp_path, "embeddings", vec_id=[0, 1, 50, 3, 4, 100, 150], embedding=embedding
    )
    assert collect_tuples(nearest_embeddings(spark, data_dir)) == [(0, 1, 1, -128)]
    data_dir = write_table(
        tmp_path, "embeddings", vec_id=pa.array([], "int64"), embedding=embedding[:0]
    )
    assert collect_tuples(nearest_embeddings(spark, data_dir)) == []

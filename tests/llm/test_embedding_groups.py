"""Groups of vectors against all pairs."""

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from wordtide.llm import embedding_groups, queries


def all_pairs(rows, threshold=0.93):
    """{(id, n_links, component_id, kept)} for unique ids."""
    usable = [(i, np.array(v, float), l) for i, v, l in rows
              if v is not None and l is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    near, root = {i: set() for i, _, _ in rows}, {i: i for i, _, _ in rows}
    for group in {(l, len(v)) for _, v, l in usable}:
        ids, vectors = zip(*[(i, v / np.linalg.norm(v)) for i, v, l in usable if (l, len(v)) == group])
        for a, b in zip(*np.nonzero(np.array(vectors) @ np.array(vectors).T >= threshold)):
            if a != b:
                near[ids[a]].add(ids[b])
    for i in sorted(near):
        todo = [i] if root[i] == i else []
        while todo:
            for j in near[todo.pop()]:
                if root[j] > i:
                    root[j] = i
                    todo.append(j)
    return {(i, len(near[i]), root[i], root[i] == i) for i in near}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_tables(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [tuple(r.values()) for r in pq.read_table(f"{data_dir}/embeddings.parquet").select(["vec_id", "embedding", "label"]).to_pylist()]
    assert {tuple(r) for r in queries.similar_vectors(spark, data_dir).collect()} == all_pairs(rows)


def test_crowds_copies_and_odd_rows(spark):
    draw = np.random.default_rng(5)

    def around(centre, spread, n):
        return (centre + spread * draw.standard_normal((n, 16))).tolist()

    narrow, wide, other = draw.standard_normal((3, 16))
    vectors = around(narrow, 0.02, 120) + around(wide, 0.22, 150) + around(other, 0.01, 3) + [[0.5] * 16] * 40 + [[5.0] * 16] * 2
    rows = [(i, v, i % 2 if i < 5 else 1) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None, *[1.0] * 15], 1), (904, vectors[9], None),
             (905, [1.0, 2.0], 1), (906, [2.0, 4.0], 1), (907, [], 1), (908, [1e200] * 16, 1), (909, [float("inf")] * 16, 1)]
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT").repartition(4)
    expected = all_pairs([r for r in rows if r[0] != 908]) - {(i, 41, 273, i == 273) for i in range(273, 315)}
    expected |= {(i, 42, 273, i == 273) for i in [*range(273, 315), 908]}
    assert {tuple(r) for r in embedding_groups.group_vectors(df).collect()} == expected
    assert embedding_groups.group_vectors(df.limit(0)).count() == 0

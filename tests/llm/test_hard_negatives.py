import numpy as np
from pyspark.sql import functions as F

from gridcast.llm.cell_index import CellIndex
from gridcast.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, vector array<double>, rank int"


def test_index_visits_every_row_below_its_bound():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(5000, 7))
    index = CellIndex(np.arange(5000), np.zeros(5000), vectors)
    seen, bound = [], np.inf
    for places, scores, next_bound in index.visit(vectors[3]):
        assert scores.max() <= bound and next_bound <= bound
        seen.extend(index.ids[places])
        bound = next_bound
    assert sorted(seen) == list(range(5000))


def brute_force(rows, anchors):
    found = {}
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        near = sorted((-int(np.dot(v, vector)), i, own) for i, own, v in rows if i != anchor and len(v) == len(vector))
        for score, positive, own in [n for n in near if n[2] == label][:5]:
            hard = [(i, -s) for s, i, own in near if own != label and 50 * -score <= 100 * -s <= 95 * -score][:3]
            found |= {(anchor, positive, k): (i, -score, s) for k, (i, s) in enumerate(hard, 1)}
    return found


def test_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(5, 6)) * 20
    rows = [(i, int(rng.integers(3)), np.floor(centres[i % 5] + rng.normal(size=6) * 8).tolist()) for i in range(600)]
    # a large group of copies, zero vectors and a few shorter ones
    rows += [(1000 + i, i % 2, rows[0][2]) for i in range(200)] + [(2000 + i, i, [0.0] * 6) for i in range(3)]
    rows += [(3000 + i, i % 2, [float(i), 2.0]) for i in range(20)]
    odd = [(None, 1, [1.0] * 6), (4000, None, [1.0] * 6), (4010, 1, None), (4020, 1, [1.0, None]), (4030, 1, [float("nan")] * 6),
           (4040, 1, [float("inf")] * 6), (4050, 1, [])]
    # repeated rows count once, and a column may share its name with one of the result
    table = spark.createDataFrame([(*r, 0) for r in rows + odd + rows[:9]], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    expected = brute_force(rows, {i for i, *_ in rows if i % 10 == 0})
    assert len(found) == len(expected) > 300
    assert {(r.anchor_id, r.positive_id, r.rank): (r.negative_id, r.positive_score, r.negative_score) for r in found} == expected


def test_no_rows_and_no_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.lit(True)).isEmpty()
    assert mine_hard_negatives(spark.createDataFrame([(1, 1, [1.0], 0)], SCHEMA), F.lit(False)).isEmpty()

"""Connected components of small graphs with long paths, stars and repeated links."""

from __future__ import annotations

import random

from martkit.operators.components import connected_components


def test_paths_stars_and_loops(spark):
    rng = random.Random(3)
    path = rng.sample(range(100, 200), 100)
    links = list(zip(path, path[1:], strict=False))
    links += [(5, i) for i in range(6, 60)] + [(5, 6), (6, 5)] + [(70, 70), (None, 3), (3, None)]
    rng.shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 100 for i in range(100, 200)} | {i: 5 for i in range(5, 60)} | {70: 70}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []

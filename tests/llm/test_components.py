"""Connected components: the right classes, and no needless rounds."""

from __future__ import annotations

import uuid

import numpy as np
import pytest

from telemark.llm.components import components


def smallest_reached(links: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest node that each node reaches, by plain relabelling."""
    label = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


DRAW = np.random.default_rng(5)
STARS = [(10 * (i % 4), 10 * (i % 4) + 1 + i // 4) for i in range(32)]
PATH = [(int(a), int(b)) for p in [DRAW.permutation(60)] for a, b in zip(p[:-1], p[1:])]
LOOSE = [(int(a), int(b)) for a, b in DRAW.integers(0, 80, (60, 2)) if a != b]


@pytest.mark.parametrize("links", [STARS, PATH, LOOSE + LOOSE[:9], [(3, 3), (4, 3)], []])
def test_smallest_node_of_each_component(spark, links):
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(smallest_reached(links).items())


def test_stars_need_no_round(spark):
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "components")
    components(spark.createDataFrame(STARS, "a long, b long"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = {s for job in status.getJobIdsForGroup(group) for s in status.getJobInfo(job).stageIds}
    run = [s for s in stages if (info := status.getStageInfo(s)) and info.numCompletedTasks]
    assert 0 < len(run) <= 6

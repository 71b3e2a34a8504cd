"""Connected groups against a plain union-find."""

from __future__ import annotations

import glob
import os
import random
import tempfile
import uuid

import numpy as np
from tickwise.llm.groups import components


def test_components_of_chains_stars_and_random_links(spark):
    draw = random.Random(3)
    links = [(k, k + 1) for k in range(20)] + [(100, 100 + k) for k in range(1, 15)] + [(7, 7)]
    links += [(draw.randrange(200, 290), draw.randrange(200, 290)) for _ in range(50)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: find(x) for x in root if find(x) != x}
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()

"""Planted paths, keys and dependencies are found, and what breaks them."""

import random
from itertools import combinations
from lendlake.operators.paths import frequent_paths


def test_paths_with_loops_and_returns(spark):
    draw = random.Random(6)
    # Made-up courses: a third return to REVIEW twice, one case is very long.
    courses = [
        ["APPLY", "REVIEW", "ERROR", "REVIEW", "ERROR", "REVIEW", "APPROVE"] if i % 3 == 0 else draw.choices(["APPLY", "REVIEW", "DRAW"], k=4)
        for i in range(90)
    ] + [["APPLY", "DRAW"] * 300]
    rows = [(i, stage, at) for i, course in enumerate(courses) for at, stage in enumerate(course)]
    draw.shuffle(rows)
    events = spark.createDataFrame(rows + rows[:50], "id long, stage string, at int")
    found = {tuple(r.path): r.cases for r in frequent_paths(events, "id", "stage", ["at"], "0.2").collect()}
    wanted = {}
    for course in courses[:-1]:
        for path in {p for n in range(1, len(course) + 1) for p in combinations(course, n)}:
            wanted[path] = wanted.get(path, 0) + 1

    def held_by_long(path):
        stages = iter(courses[-1])
        return all(stage in stages for stage in path)

    wanted = {p: n + held_by_long(p) for p, n in wanted.items()}
    assert found == {p: n for p, n in wanted.items() if n >= 0.2 * 91}
    assert found[("APPLY", "REVIEW", "ERROR", "REVIEW", "ERROR", "REVIEW", "APPROVE")] == 30
    assert frequent_paths(events.limit(0), "id", "stage", ["at"]).collect() == []

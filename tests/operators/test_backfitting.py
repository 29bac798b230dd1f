import random
from collections import Counter, defaultdict
from statistics import mean

import pytest

from layover.operators.backfitting import fit_effects
from tests.support.results import assert_same_rows, collect_sorted_rows

FACTORS = ["route", "cause", "hour"]


def fit_reference_model(rows, sweeps, shrinkage):
    intercept, effects = mean(row[-1] for row in rows), defaultdict(float)
    level_counts = Counter(level for row in rows for level in zip(FACTORS, row))
    for factor in FACTORS * sweeps:
        residual_sums = defaultdict(float)
        for *values, target in rows:
            levels = dict(zip(FACTORS, values))
            level_key = factor, levels.pop(factor)
            residual_sums[level_key] += (
                target
                - intercept
                - sum(effects[other_key] for other_key in levels.items())
            )
        effects |= {
            level_key: total / (level_counts[level_key] + shrinkage)
            for level_key, total in residual_sums.items()
        }
    return intercept, [
        (*level, level_counts[level], effect) for level, effect in effects.items()
    ]


@pytest.mark.parametrize(
    ("sweeps", "shrinkage", "broadcast"),
    [(10, 0.0, "10m"), (3, 4.0, "10m"), (2, 0.0, "-1")],
)
def test_effects_match_reference_implementation(
    spark, setting, sweeps, shrinkage, broadcast
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast)
    rng = random.Random(11)
    # Level names overlap across factors, but their effects must stay separate.
    cardinalities = (12, 4, 3)
    rows = [
        (*(str(rng.randrange(n_levels)) for n_levels in cardinalities), rng.random())
        for _ in range(150)
    ]
    model = fit_effects(
        spark.createDataFrame(rows, [*FACTORS, "y"]), FACTORS, "y", sweeps, shrinkage
    )
    intercept, expected = fit_reference_model(rows, sweeps, shrinkage)
    assert model.mean == pytest.approx(intercept)
    for factor in FACTORS:
        expected_for_factor = [row for row in expected if row[0] == factor]
        assert_same_rows(
            collect_sorted_rows(model.effects[factor]), expected_for_factor
        )

"""Minimal model candidates for exercising the training code in tests."""

from riskloom.ml.learners import override_candidates

_TINY_BOOSTING = {"rounds": 2, "depth": 2, "grid": {"rate": (0.1, 0.5)}}
TINY_CANDIDATES = override_candidates(
    {
        "logistic": {"c": 0.01, "grid": {"c": (0.001, 0.01)}},
        "random_forest": {
            "trees": 3,
            "depth": 2,
            "min_leaf_rows": 2,
            "grid": {"trees": (2, 4)},
        },
        "boosted_weighted": _TINY_BOOSTING,
        "boosted_balanced": _TINY_BOOSTING,
        "boosted_plain": _TINY_BOOSTING | {"rounds": 3, "grid": {}},
    }
)

"""The skew-safe join gives the plain join's rows whether or not keys are hot."""

import pytest

from acqlens.operators import skew_safe_join
from tests.helpers import same_bag


@pytest.fixture(scope="module")
def frames(spark):
    # Made-up rows: user "hot" holds most of the big side; "solo" has no partner.
    big = spark.createDataFrame(
        [(f"e{i}", "hot" if i % 5 else f"u{i % 7}") for i in range(200)] + [("x1", "solo"), ("x2", None)],
        "event_id string, user_id string",
    )
    small = spark.createDataFrame([("hot", "A"), ("u0", "B"), ("u1", None), ("u2", "C"), ("ghost", "D")], "uid string, campaign string")
    return big, small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("share", [0.01, 0.5, 1.0])
def test_same_rows_as_plain_join(frames, how, share):
    big, small = frames
    plain = big.join(small, big["user_id"] == small["uid"], how)
    salted = skew_safe_join(big, small, [("user_id", "uid")], how, hot_share=share, buckets=4, spread=["event_id"])
    assert salted.columns == plain.columns
    assert same_bag(salted.collect(), plain.collect())

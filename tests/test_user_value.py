"""User tokens and predicted user value."""

import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from acqlens import queries
from acqlens.config import DEFAULT
from acqlens.plans import pseudonyms
from acqlens.plans.pipeline import Pipeline
from acqlens.sources.tables import Feeds
from tests.helpers import bag_diff, counted, same_bag


@pytest.mark.parametrize("key", [b"k", b"a longer key than one block of the digest " * 4])
def test_tokens_are_keyed_digests(spark, key):
    ids = ["", "a", "A", "é", "x" * 200, None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select("id", pseudonyms.keyed_token(F.col("id"), key).alias("token"))
    want = {i: i if i is None else hmac.new(key, i.encode(), hashlib.sha256).hexdigest() for i in ids}
    assert {r.id: r.token for r in rows.collect()} == want


def test_report_from_published_tables_is_unchanged(spark, data_dir, tmp_path):
    p = Pipeline(Feeds.from_folder(spark, os.path.join(data_dir, "sf0.001")), DEFAULT)
    events, billing = pseudonyms.publish_pseudonymised(p, b"made up for the test", str(tmp_path))
    assert "user_id" not in events.columns + billing.columns
    got, want = pseudonyms.report_from_published(p, events, billing).collect(), p.marketing_performance_daily.collect()
    assert same_bag(got, want), bag_diff(got, want)
    ids = {r[0] for r in p.attribution_events_clean.select("user_id").distinct().collect()} - {None}
    texts = {v for df in (events, billing) for r in df.collect() for v in r if isinstance(v, str)}
    assert not ids & texts


def test_nothing_is_written_without_a_key(spark, data_dir, tmp_path):
    p = Pipeline(Feeds.from_folder(spark, os.path.join(data_dir, "sf0.001")), DEFAULT)
    with pytest.raises(ValueError):
        pseudonyms.publish_pseudonymised(p, b"", str(tmp_path))
    assert not os.listdir(tmp_path)


def test_predictions_beat_the_mean_on_later_users(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    p = queries.pipeline(spark, folder)
    got = queries.predict_user_value(spark, folder).toPandas().set_index("user_id")
    assert got.index.is_unique and got.predicted_d30.notna().all()
    # Revenue from 0 to 30 days after the install, worked out from single transactions.
    paid = p.billing_transactions_clean.join(p.first_touch, "user_id").where(
        F.datediff(F.to_date("created_at_local"), F.to_date("first_install_at_local")).between(0, 30)
    )
    paid = paid.groupBy("user_id").agg(F.sum("amount_usd").cast("double").alias("d30")).toPandas().set_index("user_id").d30
    got["d30"] = paid.reindex(got.index).fillna(0.0)
    train = got[(got.split == "train") & (got.index != "00000000-0000-0000-0000-000000000000")]
    test = got[got.split == "test"]
    assert len(test) >= 1000
    assert ((test.d30 - test.predicted_d30) ** 2).sum() <= 0.6 * ((test.d30 - train.d30.mean()) ** 2).sum()
    assert abs(test.predicted_d30.sum() / test.d30.sum() - 1) <= 0.3


def test_prediction_without_a_long_history(spark):
    from tests.golden import golden_feeds

    p = Pipeline(golden_feeds(spark), DEFAULT)
    from acqlens.plans import user_value

    got = user_value.predict_user_value(p.first_touch, p.attribution_events_clean, p.billing_transactions_clean).collect()
    assert all(r.split == "score" and r.predicted_d30 == float(r.revenue_d3) for r in got)


def test_users_are_summed_once_for_learning_and_predicting(spark, data_dir):
    from acqlens.plans import user_value

    p = queries.pipeline(spark, f"{data_dir}/sf0.001")
    billing, reads = counted(p.billing_transactions_clean.localCheckpoint(), spark)
    predicted = user_value.predict_user_value(p.first_touch, p.attribution_events_clean, billing)
    assert predicted.where("split = 'train'").count() and predicted.count()
    assert reads.value <= 2 * billing.count(), "once for the last day, once for the sums"

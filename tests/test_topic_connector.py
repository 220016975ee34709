"""Publishing through a connector other than Spark's own file formats."""

import glob
import json
import os
import subprocess
import sys

import pytest

from tests.topic_connector import connector
from tickline.plans import upkeep
from tickline.sources import sinks


@pytest.fixture()
def topic(spark, scratch):
    spark.dataSource.register(connector())
    return {"format": "test_topic", "folder": scratch}


def test_options_arrive_unchanged(spark, topic):
    messages = spark.createDataFrame([(b"one",), (b"two",)], "value binary")
    given = {"kafka.bootstrap.servers": "host:1,host:2", "topic": "Quotes of today", "empty": ""}
    sinks.publish_quotes(messages, **topic, **given)
    with open(*glob.glob(f"{topic['folder']}/*.commit")) as f:
        options = json.load(f)["options"]
    assert {k: options.get(k, options.get(k.lower())) for k in given} == given
    assert sorted(bytes(r.value) for r in sinks.read_topic(spark, **topic).collect()) == [b"one", b"two"]


def test_a_task_that_is_tried_again_publishes_nothing_twice(spark, topic):
    # a session of its own, since local sessions give up on a task's first failure
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-m", "tests.topic_connector", topic["folder"]], cwd=root, check=True, timeout=300, capture_output=True)
    written = glob.glob(f"{topic['folder']}/*.messages")
    got = sorted(bytes(r.value).decode() for r in sinks.read_topic(spark, **topic).collect())
    assert got == [f"message {i}" for i in range(10)] and sum(len(open(f).readlines()) for f in written) == 20


def test_missed_quotes_reach_any_topic_once(spark, sf001, topic):
    sent = upkeep.missed_quote_backfill_job(spark, sf001, **topic).count()
    assert sent == sinks.read_topic(spark, **topic).count() > 0
    assert upkeep.missed_quote_backfill_job(spark, sf001, **topic).count() == 0

"""The share of one task stays bounded when the tables grow and the session has few shuffle partitions."""

from enrolflow.operators import clean
from enrolflow.plans.common import Dataset
from enrolflow.session import shuffle_parts

INITIAL = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_learner_sequences_are_built_in_many_tasks(spark, small_dir, monkeypatch):
    small = {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    before = {k: spark.conf.get(k, None) for k in small}
    monkeypatch.setattr(clean, "TASK_ROWS", 2_000)
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        assert Dataset(spark, small_dir).sequences.rdd.getNumPartitions() > 4
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_the_session_keeps_its_own_number_of_parts(spark):
    before = spark.conf.get(INITIAL, None)
    with shuffle_parts(spark, 1_000):
        assert spark.conf.get(INITIAL) == "1000"
        with shuffle_parts(spark, 3):
            assert spark.conf.get(INITIAL) == "1000"
    assert spark.conf.get(INITIAL, None) == before

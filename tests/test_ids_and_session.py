from pyspark.sql import functions as F

from coachlens.operators.ids import with_contiguous_ids
from coachlens.session import CHECKPOINT_CONF, shared_dir


def test_ids_are_one_to_n_over_many_partitions(spark):
    df = spark.range(0, 1000, numPartitions=13).withColumn("x", F.col("id") % 7).repartition(17)
    out = with_contiguous_ids(df.drop("id"), "rid")
    stats = out.agg(F.min("rid"), F.max("rid"), F.countDistinct("rid"), F.count(F.lit(1))).first()
    assert tuple(stats) == (1, 1000, 1000, 1000)
    assert out.columns == ["rid", "x"]


def test_ids_of_an_empty_frame(spark):
    empty = spark.createDataFrame([], "x int")
    assert with_contiguous_ids(empty, "rid").count() == 0


def test_shared_dir_follows_the_session(spark):
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    folder = shared_dir(spark)
    if configured:
        assert folder == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_spread_only_widens_narrow_inputs(spark):
    from coachlens.sources.tables import spread
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100, numPartitions=1)
    assert spread(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(100, numPartitions=cores + 3)
    assert spread(wide).rdd.getNumPartitions() == cores + 3
    assert sorted(r.id for r in spread(narrow).collect()) == list(range(100))

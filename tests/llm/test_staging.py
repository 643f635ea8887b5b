"""Intermediate tables must be computed at their plan's full parallelism and read with partitions sized by row count."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.functions import spark_partition_id

from cutline.llm.staging import ROWS_PER_TASK, setting, checkpoint_narrow


def test_checkpoint_partition_count_scales_with_row_count(spark):
    for n_rows in (100, 30 * ROWS_PER_TASK):
        checkpointed_df = checkpoint_narrow(
            spark.range(0, n_rows, 1, 64).select(
                spark_partition_id().alias("computed_in")
            )
        )
        assert checkpointed_df.distinct().count() == 64
        assert checkpointed_df.rdd.getNumPartitions() == 2 + n_rows // ROWS_PER_TASK


def test_concurrent_config_overrides_restore_original_value(spark):
    def override_config(value: int) -> str:
        with setting(spark, config_key, str(value)):
            return spark.conf.get(config_key)

    original_value = spark.conf.get(
        config_key := "spark.sql.maxConcurrentOutputFileWriters"
    )
    with ThreadPoolExecutor(8) as pool:
        assert list(pool.map(override_config, range(1, 100))) == list(
            map(str, range(1, 100))
        )
    assert spark.conf.get(config_key) == original_value

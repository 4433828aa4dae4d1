"""The all-models entry points store exactly what the single-model jobs compute."""

from helpers import rows_of_spark
from querylens import jobs
from querylens.sources.store import MODEL_SCHEMAS


def stored(spark, summary, model):
    row = [r for r in summary.collect() if r.model == model][0]
    df = spark.read.schema(MODEL_SCHEMAS[model]).parquet(row.location).select(*MODEL_SCHEMAS[model].fieldNames())
    assert df.count() == row.row_count
    return df


def test_backfill_all_models_equals_single_jobs(spark, small_dir):
    summary = jobs.backfill_all_models(spark, small_dir)
    for model, job in (
        ("table_usage", jobs.table_usage_backfill),
        ("user_access", jobs.user_access_backfill),
        ("daily_performance", jobs.daily_performance_backfill),
    ):
        assert rows_of_spark(stored(spark, summary, model)) == rows_of_spark(job(spark, small_dir)), model


def test_refresh_all_models_equals_single_jobs(spark, small_dir):
    summary = jobs.refresh_all_models(spark, small_dir)
    for model, job in (
        ("table_usage", jobs.table_usage_refresh),
        ("user_access", jobs.user_access_refresh),
        ("daily_performance", jobs.daily_performance_refresh),
    ):
        assert rows_of_spark(stored(spark, summary, model)) == rows_of_spark(job(spark, small_dir)), model

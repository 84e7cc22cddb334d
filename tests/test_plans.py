"""Physical plans: pruning and pushdown reach the scan, no Cartesian
products, Python only where the spectral kernel needs it."""


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_folder_filter_is_pushed(spark, sf001):
    from pyspark.sql import functions as F

    from surgewatch.operators.groups import suspect_requests
    from surgewatch.sources.search_log import valid_requests
    from surgewatch.sources.tables import read_table

    users = spark.createDataFrame([("x",)], "uid string")
    plan = _plan(suspect_requests(valid_requests(read_table(spark, sf001, "search_log")), users).select(F.col("uid")))
    assert "PushedFilters" in plan and "EqualTo(source,current)" in plan

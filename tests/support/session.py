import re
from contextlib import contextmanager


@contextmanager
def override_conf(spark, name, value):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df):
    """Assert the plan has no Cartesian product, nested loop join or row-wise Python UDF; return it."""
    plan = get_executed_plan(df)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    return plan

"""Helpers that avoid re-evaluating expensive expressions per row and rebuilding large expression trees."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import get_active_spark_context

Built = TypeVar("Built")


def with_column_evaluated_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated exactly once per row.

    The optimizer inlines a projected expression into every filter that references it, but does not inline a
    generator's output.
    """
    return df.withColumn(col_name, F.explode(F.array(expr)))


def takes_names(build: Callable[..., Built]) -> Callable[..., Built]:
    """Decorate an expression builder to also accept column names, like Spark's built-in functions.

    Calls without Column arguments are memoized. Each expression node takes several Py4J calls to build, which can
    account for a significant share of a short query's runtime.
    """

    def build_expr(args: tuple) -> Built:
        return build(*(F.col(arg) if isinstance(arg, str) else arg for arg in args))

    @lru_cache(maxsize=32)
    def build_expr_cached(_: SparkContext, args: tuple) -> Built:
        return build_expr(args)

    @wraps(build)
    def wrapper(*args) -> Built:
        if any(isinstance(arg, Column) for arg in args):
            return build_expr(args)
        return build_expr_cached(get_active_spark_context(), args)

    return wrapper

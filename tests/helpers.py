import collections
import math

from pyspark.sql.types import StructType


def norm(v):
    if isinstance(v, float) and not math.isnan(v):
        return round(v, 9)
    return v


def rows(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def same_rows(a, b):
    return collections.Counter(a) == collections.Counter(b)


def frame(spark, data, schema: StructType | str):
    return spark.createDataFrame(data, schema)

"""A Bloom filter for cheaply dropping rows that cannot match before they are shuffled.

This reuses the runtime Bloom filter that Spark injects before some joins. Spark does so only for
keys from a small filtered table, and does not expose the two expressions as SQL functions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

BLOOM_MAX_BITS_CONF = "spark.sql.optimizer.runtime.bloomFilter.maxNumBits"

BITS_PER_KEY = 16
# Below this many bits per key, the false positive rate is too high for the filter to be useful.
MIN_BITS_PER_KEY = 4


def bloom_might_contain(value: Column, keys_df: DataFrame) -> Column:
    """Test whether ``value``, including null, is in ``keys_df``, with occasional false positives.

    ``keys_df`` must have one column of the same type, and should be materialized since it is read
    twice. The filter is capped at Spark's limit (8 MB by default). With too many keys for that, no
    filter is built and the predicate is always true. Always follow with an exact comparison.
    """
    spark = keys_df.sparkSession
    num_keys = max(keys_df.count(), 1)
    num_bits = min(num_keys * BITS_PER_KEY, int(spark.conf.get(BLOOM_MAX_BITS_CONF)))
    if num_bits < num_keys * MIN_BITS_PER_KEY:
        return lit(True)
    size_args = [lit(size).cast("bigint") for size in (num_keys, num_bits)]
    bloom_agg = _build_catalyst_expression(
        spark, "aggregate.BloomFilterAggregate", xxhash64("key"), *size_args
    )
    bloom_filter = keys_df.toDF("key").agg(bloom_agg.alias("bloom_filter")).scalar()
    return _build_catalyst_expression(
        spark, "BloomFilterMightContain", bloom_filter, xxhash64(value)
    )


def _build_catalyst_expression(
    spark: SparkSession, class_name: str, *args: Column
) -> Column:
    expr_class = getattr(
        spark._jvm, f"org.apache.spark.sql.catalyst.expressions.{class_name}"
    )
    expr = expr_class(*[spark._jsparkSession.expression(arg._jc) for arg in args])
    return Column(spark._jvm.org.apache.spark.sql.classic.ExpressionUtils.column(expr))

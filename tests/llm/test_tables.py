"""Test the size limit on Arrow batches passed to Python UDFs."""

import pyarrow as pa
from pyspark.sql import functions as F

from holdfast.llm.tables import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, use_small_batches

TEXT_BYTES = 1 << 20


def test_arrow_batches_of_long_texts_respect_byte_limit(spark):
    @F.arrow_udf("long")
    def batch_size_udf(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts))

    def get_batch_sizes(batches):
        return (
            pa.record_batch({"rows": [len(batch)] * len(batch)}) for batch in batches
        )

    session = spark.newSession()
    use_small_batches(session)
    long_text = F.rpad(F.col("id").cast("string"), TEXT_BYTES, "x")
    texts_df = session.range(30, numPartitions=1).select(long_text.alias("text"))
    for sizes_df in (
        texts_df.select(batch_size_udf("text")),
        texts_df.mapInArrow(get_batch_sizes, "rows long"),
    ):
        batch_sizes = [size for (size,) in sizes_df.collect()]
        assert (
            len(batch_sizes) == 30 and max(batch_sizes) <= BATCH_BYTES // TEXT_BYTES + 1
        )


def test_preserves_existing_session_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "100m")
    use_small_batches(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "100m"

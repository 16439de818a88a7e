"""Test the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
import pyarrow.compute as pc

from yearloom.llm.frames import BATCH_BYTES_CONF, limit_batch_bytes


def test_limits_batch_size_without_splitting_oversized_text(spark):
    def get_text_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"sizes": [pc.binary_length(batch["text"]).to_pylist()]}
            )

    session = spark.newSession()
    limit_batch_bytes(session)
    texts = session.range(0, 7, 1, 1).selectExpr(
        "repeat('x', IF(id = 0, 20000000, 3000000)) AS text"
    )
    sizes_per_batch = [
        row.sizes
        for row in texts.mapInArrow(get_text_sizes, "sizes array<long>").collect()
    ]
    assert sizes_per_batch == [[20_000_000], [3_000_000] * 3, [3_000_000] * 3]


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF, "1m")
    limit_batch_bytes(session)
    assert session.conf.get(BATCH_BYTES_CONF) == "1m"

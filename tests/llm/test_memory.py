"""Test the memory that pipeline tasks use outside the executor's JVM heap. All texts are synthetic."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline
from staygrid.llm.memory import BATCH_BYTES_CONF, limit_arrow_batch_size
from staygrid.llm.texts import chunks


def test_python_workers_use_small_arrow_batches_and_system_allocator(spark):
    def get_batch_stats(batches):
        for batch in batches:
            row_count = sum(len(chunk) for chunk in chunks([batch]))
            pool = pa.default_memory_pool().backend_name
            yield pa.record_batch(
                {"rows": [row_count], "size": [batch.nbytes], "pool": [pool]}
            )

    session = spark.newSession()
    df = session.range(200, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 20000) || id AS text"
    )
    corpus_pipeline.replace_personal_data(session, df, "")
    row_counts, sizes, pools = zip(
        *df.mapInArrow(get_batch_stats, "rows long, size long, pool string").collect()
    )
    assert sum(row_counts) == 200 and max(sizes) < 5 << 20 and set(pools) == {"system"}


def test_configured_batch_size_limit_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONF) == "32m"

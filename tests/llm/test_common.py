"""Shared pieces of the text operators."""

import pyarrow as pa

from placeframe.llm.common import BATCH_ROWS, map_arrow


def test_python_gets_few_rows_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([batch.num_rows], pa.int64())})

    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    try:
        for setting, most in ((10_000, BATCH_ROWS), (0, BATCH_ROWS), (100, 100)):
            spark.conf.set(name, setting)
            rows = [r.n for r in map_arrow(spark.range(0, 3000, 1, 1), sizes, "n bigint").collect()]
            assert sum(rows) == 3000 and max(rows) == most
    finally:
        spark.conf.set(name, before)

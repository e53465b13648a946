"""The command line runs jobs by name."""

from __future__ import annotations

import os
import tempfile

from compare import data_dir

from voltlake.__main__ import jobs, main


def test_writes_a_job_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="voltlake-cli-"), "feed_counts")
    main(["dq_feed_counts", data_dir("sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() == 6

"""Test running a corpus job by name from the command line."""

import pyarrow as pa
import pyarrow.parquet as pq

from postpulse.llm import __main__ as command_line
from tests.llm.samples import row_multiset


def test_job_writes_report(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda cores: spark)
    docs = pa.table({"doc_id": [1, 2, 3], "text": ["same", "SAME", None]})
    pq.write_table(docs, tmp_path / "documents.parquet")
    output = str(tmp_path / "report")
    command_line.main(["exact_copies", "--data", str(tmp_path), "--output", output])
    assert sorted(row_multiset(spark.read.parquet(output), "doc_id", "keep_id")) == [
        (1, 2),
        (2, 2),
        (3, 3),
    ]

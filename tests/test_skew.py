"""Jobs built on per-viewer trailing windows give the same rows when active viewers are split across tasks."""

import pytest

from compare import assert_same, duck
from reckon.operators import sequences
from reckon.plans import datasets, features, histories

JOBS = [
    ("history_samples", histories.history_samples, histories.HISTORY_SAMPLES_SQL),
    ("leave_last_out_split", histories.leave_last_out_split, histories.LEAVE_LAST_OUT_SQL),
    ("retrieval_dataset", datasets.retrieval_dataset, datasets.RETRIEVAL_DATASET_SQL),
    ("pool_sequence", features.pool_sequence, features.POOL_SEQUENCE_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("chunk", [7, 60])
def test_split_viewers_match_sql(spark, monkeypatch, sf001, name, job, sql, chunk):
    monkeypatch.setattr(sequences, "CHUNK_ROWS", chunk)
    assert_same(job(spark, sf001), duck(sf001), sql)

"""The latest-ratings stream keeps its table right when it is stopped and started again."""

from __future__ import annotations

from reckon.sources.tables import SCHEMAS
from reckon.streaming.latest import compact_latest_ratings, read_latest_ratings, start_latest_ratings


def test_stream_resumes_after_a_stop(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / name) for name in ("source", "table", "checkpoint"))
    columns = ["user_id", "movie_id", "rating", "rated_at"]

    def arrive(*rows):
        spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long").selectExpr(
            *[f"cast({f.name} as {f.dataType.simpleString()}) {f.name}" if f.name in columns else
              f"cast(null as {f.dataType.simpleString()}) {f.name}" for f in SCHEMAS["ratings"]]
        ).coalesce(1).write.mode("append").parquet(source)

    def run():
        start_latest_ratings(spark, source, table, checkpoint, files_per_trigger=1).awaitTermination()
        return sorted(map(tuple, read_latest_ratings(spark, table).select(columns).collect()))

    arrive((1, 1, 3, 100), (1, 1, 4, 100), (1, 2, 5, 50), (2, 1, 9, 70), (2, 2, 1, None))
    arrive((1, 2, 2, 60))
    assert run() == [(1, 1, 4, 100), (1, 2, 2, 60)]
    arrive((1, 1, 5, 99), (1, 2, 1, 61), (3, 1, 2, 5), (3, 1, 2, 5))  # late, newer, new and repeated
    expected = [(1, 1, 4, 100), (1, 2, 1, 61), (3, 1, 2, 5)]
    assert run() == expected
    assert run() == expected  # nothing new
    compacted = compact_latest_ratings(spark, table, str(tmp_path / "compact"))
    assert sorted(map(tuple, compacted.select(columns).collect())) == expected

"""The session stream on made-up events: silent users, open sessions and restarts."""

import datetime as dt

from kitemart.streaming import jobs as S

SCHEMA = "user_id long, event_type string, timestamp timestamp_ntz, event_data string, received_at timestamp_ntz"


def _at(day: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, minutes=minute)


def test_sessions_of_silent_users_and_after_a_preview(spark, tmp_path):
    landing, store, checkpoint = (str(tmp_path / n) for n in ("landing", "store", "checkpoint"))

    def land(*events: tuple[int, str, dt.datetime]) -> None:
        rows = [(user, kind, at, "{}", at) for user, kind, at in events]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        S.start_user_sessions(S.event_stream(spark, landing), store, checkpoint).awaitTermination()

    def result(**options) -> list[tuple]:
        rows = S.user_sessions_result(spark, store, **options).collect()
        return sorted((r.user_id, r.session_no, r.session_start, r.session_end, r.events) for r in rows)

    land((1, "login", _at(0)), (1, "click", _at(0, 10)), (2, "login", _at(0)))
    assert result() == []
    assert result(ended=True) == [(1, 1, _at(0), _at(0, 10), 2), (2, 1, _at(0), _at(0), 1)]
    # The look at the open sessions takes nothing from the next batch.
    land((1, "click", _at(0, 30)), (1, "login", _at(3)))
    assert result(ended=True)[:2] == [(1, 1, _at(0), _at(0, 30), 3), (1, 2, _at(3), _at(3), 1)]
    # User 2 never returns, yet its session is final once the delay has passed.
    land((3, "login", _at(60)))
    assert result() == [(1, 1, _at(0), _at(0, 30), 3), (1, 2, _at(3), _at(3), 1), (2, 1, _at(0), _at(0), 1)]

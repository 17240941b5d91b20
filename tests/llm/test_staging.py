from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from threading import Event

from wardline.llm import staging

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_concurrent_writes_enable_shuffle_cleanup_and_restore_session_config(
    spark, monkeypatch
):
    started, can_finish = ({name: Event() for name in "ab"} for _ in range(2))

    def fake_write_and_read(df, name):
        started[name].set()
        can_finish[name].wait(30)
        return spark.conf.get(_SHUFFLE_CLEANUP_KEY)

    monkeypatch.setattr(staging, "write_and_read", fake_write_and_read)
    with ThreadPoolExecutor(2) as pool:
        futures = {}
        for name in "ab":
            futures[name] = pool.submit(staging.store, spark.range(1), name)
            started[name].wait(30)
        for name in "ab":
            can_finish[name].set()
            assert futures[name].result() == "true"
    assert spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "false"

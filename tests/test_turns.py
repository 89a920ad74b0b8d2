import time

import pytest
from kithmart.session import map_concurrently, run_concurrently
from kithmart.sources.files import Folder
from kithmart.warehouse import turns
from kithmart.warehouse.turns import acquire_lock
from tests.support import SimulatedCrash


def test_lock_stays_exclusive_when_held_past_lease_duration(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(turns, "LEASE_SECONDS", 3)
    log = []

    def hold_lock(worker_id):
        with acquire_lock(Folder(spark, str(tmp_path))):
            log.append(worker_id)
            time.sleep(4 if len(log) == 1 else 0.01)
            log.append(worker_id)

    map_concurrently(spark, hold_lock, range(8))
    assert (
        log[::2] == log[1::2]
        and sorted(log[::2]) == list(range(8))
        and not list(tmp_path.iterdir())
    )


def test_lock_recovers_from_failed_or_killed_holder_and_is_reentrant_for_child_jobs(
    spark, tmp_path
):
    folder = Folder(spark, str(tmp_path))
    stale_lock = (
        tmp_path
        / f"1-killed_holds_{time.time_ns() - int((turns.LEASE_SECONDS - 1) * 1e9)}"
    )
    stale_lock.mkdir()

    def acquire_and_release():
        with acquire_lock(folder) as is_new:
            return is_new

    start = time.monotonic()
    with pytest.raises(SimulatedCrash), acquire_lock(folder):
        assert time.monotonic() - start > 0.5 and run_concurrently(
            spark, acquire_and_release, acquire_and_release
        ) == [False, False]
        raise SimulatedCrash
    assert acquire_and_release() and list(tmp_path.iterdir()) == [stale_lock]

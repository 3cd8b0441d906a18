"""Tests for Python worker memory retention after a task completes."""

import subprocess
import sys
from pathlib import Path

import pytest

TASK_SCRIPT = """
import os
import numpy as np
import pyarrow as pa
from flightspark.llm.tasks import record_batches

def resident_mb():
    return int(open("/proc/self/statm").read().split()[1]) * os.sysconf("SC_PAGE_SIZE") // 2**20

def work():
    arrays = [np.ones(8000) for _ in range(3000)]
    kept.append(arrays[-1])
    yield [[len(arrays)]]

kept, fields = [], pa.record_batch({"n": [1]}).schema
before = resident_mb()
assert [batch.to_pydict() for batch in record_batches(work(), fields)] == [{"n": [3000]}]
print(resident_mb() - before)
"""


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_freed_task_memory_is_released_to_os():
    retained_mb = subprocess.check_output(
        [sys.executable, "-c", TASK_SCRIPT], cwd=Path(__file__).parents[2], timeout=120
    )
    assert int(retained_mb) < 40

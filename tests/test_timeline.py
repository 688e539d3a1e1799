import pytest
from replay_check import replay_by_rebuild

from payledger.plans import timeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_pass_replay_equals_rebuilding(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    fast = sorted(timeline.upload_replay_history(spark, path).collect())
    slow = sorted(replay_by_rebuild(spark, path).collect())
    assert fast == slow

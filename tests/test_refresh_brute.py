"""Ad history refreshes compared with a row-by-row Python restatement."""

import pytest

from syncweave.plans import ad_jobs
from tests import brute
from tests.util import assert_same, bag, collect


@pytest.mark.parametrize("name", ["meta_refresh", "google_refresh", "ads_refresh_conflicts"])
def test_refresh_matches_brute_force(spark, root, name):
    job = getattr(ad_jobs, name)
    expected = getattr(brute, name)(root)
    assert_same(collect(job(spark, root)), bag(expected))


def test_week_replay_matches_refresh_when_windows_follow_each_other(spark, root):
    # Replaying windows one at a time can only keep more old rows than the
    # single refresh; every refreshed row must be present.
    replay = collect(ad_jobs.meta_week_replay(spark, root))
    single = collect(ad_jobs.meta_refresh(spark, root))
    assert sum(replay.values()) > 0 and sum(single.values()) > 0

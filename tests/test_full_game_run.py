import os

import pytest

from reelcat.plans import catalog_jobs


@pytest.mark.parametrize("job", [catalog_jobs.full_game_catalog, catalog_jobs.write_feed,
                                 catalog_jobs.condensed_from_written_feed], ids=lambda j: j.__name__)
def test_full_game_runs_need_no_feed(spark, sf0001, tmp_path, job):
    for name in os.listdir(sf0001):
        if name != "game_feed.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    assert sorted(map(tuple, job(spark, str(tmp_path)).collect()), key=repr) == \
        sorted(map(tuple, job(spark, sf0001).collect()), key=repr)

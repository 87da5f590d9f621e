"""Open data and adjusted comparisons against DuckDB SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from vigia.plans import releases as R
from vigia.plans import releases_sql as Q
from vigia.plans.notifications import silver

CASES = [
    (R.publish_open_notifications, Q.OPEN_NOTIFICATIONS_SQL),
    (R.vaccination_effect_adjusted, Q.VACCINATION_EFFECT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_nearly_every_row_is_released_in_groups_of_ten(spark, odd, tmp_path):
    path = str(tmp_path / "open.parquet")
    R.publish_open_notifications(spark, odd, path)
    released = spark.read.parquet(path).toPandas()
    assert released["linhas"].min() >= 10
    assert 0 <= silver(spark, odd).count() - released["linhas"].sum() <= 9

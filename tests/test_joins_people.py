import os

import pytest

from kiln.plans import joins, people
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize(
    "job,sql",
    [
        (joins.reduce_side_join, joins.REDUCE_SIDE_JOIN_SQL),
        (joins.map_side_join, joins.MAP_SIDE_JOIN_SQL),
        (joins.null_bypass_join, joins.NULL_BYPASS_JOIN_SQL),
        (joins.equi_join_fanout, joins.EQUI_JOIN_FANOUT_SQL),
        (joins.null_salted_join, joins.NULL_SALTED_JOIN_SQL),
        (people.people_sql_filter, people.PEOPLE_SQL_FILTER_SQL),
        (people.collect_matching_names, people.COLLECT_MATCHING_NAMES_SQL),
        (people.mixed_list_typed, people.MIXED_LIST_TYPED_SQL),
    ],
)
def test_jobs_match_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)

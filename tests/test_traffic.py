import pytest

from kiln.plans import traffic
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    import os
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize(
    "job,sql",
    [
        (traffic.traffic_totals, traffic.TRAFFIC_TOTALS_SQL),
        (traffic.traffic_rank, traffic.TRAFFIC_RANK_SQL),
        (traffic.traffic_prefix_parts, traffic.TRAFFIC_PREFIX_PARTS_SQL),
        (traffic.traffic_job_counters, traffic.TRAFFIC_JOB_COUNTERS_SQL),
        (traffic.route_distinct_lines, traffic.ROUTE_DISTINCT_LINES_SQL),
        (traffic.compressed_rewrite, traffic.COMPRESSED_REWRITE_SQL),
        (traffic.split_fields_udtf, traffic.SPLIT_FIELDS_SQL),
    ],
)
def test_traffic_jobs_match_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)


def test_decode_status_codes(spark, sf_small):
    assert_same(traffic.decode_status_codes(spark, sf_small), duck(sf_small), traffic.DECODE_STATUS_CODES_SQL)


def test_decode_fails_on_unknown_code(spark):
    from pyspark.sql import functions as F
    from kiln.operators.joins import decode_values

    df = spark.createDataFrame([("200",), ("302",)], "status string")
    with pytest.raises(Exception, match="302"):
        decode_values(df, "status", traffic.STATUS_NAMES, "name").collect()


def test_counters_add_up(spark, sf_small):
    row = traffic.traffic_job_counters(spark, sf_small).first()
    assert row.empty_lines + row.short_lines + row.bad_number_lines + row.good_lines == row.lines

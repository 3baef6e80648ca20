import os

import pytest

from kiln.plans import cells
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize(
    "job,sql",
    [
        (cells.cells_latest, cells.CELLS_LATEST_SQL),
        (cells.cells_as_of, cells.CELLS_AS_OF_SQL),
        (cells.cells_history, cells.CELLS_HISTORY_SQL),
        (cells.cells_get_batch, cells.CELLS_GET_BATCH_SQL),
        (cells.cells_versions, cells.CELLS_VERSIONS_SQL),
        (cells.cells_get, cells.CELLS_GET_SQL),
        (cells.cells_scan_range, cells.CELLS_SCAN_RANGE_SQL),
        (cells.cells_dump, cells.CELLS_DUMP_SQL),
        (cells.cells_increment, cells.CELLS_INCREMENT_SQL),
        (cells.cells_count, cells.CELLS_COUNT_SQL),
        (cells.cells_purge, cells.CELLS_PURGE_SQL),
        (cells.cells_filter_list, cells.CELLS_FILTER_LIST_SQL),
        (cells.cells_dependent_column, cells.CELLS_DEPENDENT_COLUMN_SQL),
        (cells.cells_where_column, cells.CELLS_WHERE_COLUMN_SQL),
        (cells.cells_prefix_filter, cells.CELLS_PREFIX_FILTER_SQL),
        (cells.cells_at_timestamps, cells.CELLS_AT_TIMESTAMPS_SQL),
        (cells.cells_first_per_row, cells.CELLS_FIRST_PER_ROW_SQL),
        (cells.cells_skip_rows, cells.CELLS_SKIP_ROWS_SQL),
        (cells.cells_while_match, cells.CELLS_WHILE_MATCH_SQL),
        (cells.cells_page, cells.CELLS_PAGE_SQL),
        (cells.cells_diff, cells.CELLS_DIFF_SQL),
        (cells.cells_export_wide, cells.CELLS_EXPORT_WIDE_SQL),
        (cells.key_split_points, cells.KEY_SPLIT_POINTS_SQL),
        (cells.range_partition_cells, cells.RANGE_PARTITION_CELLS_SQL),
        (cells.spread_hot_keys, cells.SPREAD_HOT_KEYS_SQL),
    ],
)
def test_cell_jobs_match_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)

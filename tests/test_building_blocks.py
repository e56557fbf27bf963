import pytest

from roadlens.plans import building_blocks
from tests.compare import assert_same

CASES = [
    (building_blocks.project_columns, building_blocks.PROJECT_COLUMNS_SQL),
    (building_blocks.project_derived, building_blocks.PROJECT_DERIVED_SQL),
    (building_blocks.project_drop, building_blocks.PROJECT_DROP_SQL),
    (building_blocks.project_rename, building_blocks.PROJECT_RENAME_SQL),
    (building_blocks.filter_equals_query, building_blocks.FILTER_EQUALS_SQL),
    (building_blocks.filter_exclude_values, building_blocks.FILTER_EXCLUDE_VALUES_SQL),
    (building_blocks.filter_range, building_blocks.FILTER_RANGE_SQL),
    (building_blocks.filter_keyword, building_blocks.FILTER_KEYWORD_SQL),
    (building_blocks.filter_keyword_any_column, building_blocks.FILTER_KEYWORD_ANY_COLUMN_SQL),
    (building_blocks.filter_drop_nulls, building_blocks.FILTER_DROP_NULLS_SQL),
    (building_blocks.join_inner_condition, building_blocks.JOIN_INNER_CONDITION_SQL),
    (building_blocks.join_left_anti, building_blocks.JOIN_LEFT_ANTI_SQL),
    (building_blocks.join_left_semi, building_blocks.JOIN_LEFT_SEMI_SQL),
    (building_blocks.join_semi_top_k, building_blocks.JOIN_SEMI_TOP_K_SQL),
    (building_blocks.agg_count_rows, building_blocks.AGG_COUNT_ROWS_SQL),
    (building_blocks.agg_count_non_null, building_blocks.AGG_COUNT_NON_NULL_SQL),
    (building_blocks.agg_group_count, building_blocks.AGG_GROUP_COUNT_SQL),
    (building_blocks.agg_group_sum, building_blocks.AGG_GROUP_SUM_SQL),
    (building_blocks.agg_distinct, building_blocks.AGG_DISTINCT_SQL),
    (building_blocks.agg_drop_duplicates, building_blocks.AGG_DROP_DUPLICATES_SQL),
    (building_blocks.agg_count_distinct, building_blocks.AGG_COUNT_DISTINCT_SQL),
    (building_blocks.agg_two_level, building_blocks.AGG_TWO_LEVEL_SQL),
    (building_blocks.window_row_number_band, building_blocks.WINDOW_ROW_NUMBER_BAND_SQL),
    (building_blocks.window_dense_rank_band, building_blocks.WINDOW_DENSE_RANK_BAND_SQL),
    (building_blocks.window_top_per_group, building_blocks.WINDOW_TOP_PER_GROUP_SQL),
    (building_blocks.sort_desc, building_blocks.SORT_DESC_SQL),
    (building_blocks.top_k_query, building_blocks.TOP_K_SQL),
    (building_blocks.scalar_regexp_extract, building_blocks.SCALAR_REGEXP_EXTRACT_SQL),
    (building_blocks.scalar_substring, building_blocks.SCALAR_SUBSTRING_SQL),
    (building_blocks.scalar_lenient_int, building_blocks.SCALAR_LENIENT_INT_SQL),
    (building_blocks.scalar_add, building_blocks.SCALAR_ADD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale, sf001, odd_dir):
    data_dir = sf001 if scale == "sf0.01" else odd_dir
    assert_same(job(spark, data_dir), data_dir, sql)


def test_sort_desc_order(spark, sf001):
    assert_same(building_blocks.sort_desc(spark, sf001), sf001, building_blocks.SORT_DESC_SQL, ordered=True)

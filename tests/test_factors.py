"""Factor combinations against counting every subset of every crash."""

from collections import Counter
from itertools import combinations

import pytest

from roadlens.plans import factors
from tests.compare import duckdb_rows

CRASH_FACTORS_SQL = """
WITH cur AS (SELECT CRASH_ID, arg_max(coalesce(CRASH_SEV_ID, ''), RPT_RECEIVED_TS) = 'KILLED' AS fatal FROM crashes GROUP BY 1),
f AS (SELECT CRASH_ID, unnest([CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID, CONTRIB_FACTR_P1_ID]) AS f FROM crash_units)
SELECT fatal, list(DISTINCT f) FILTER (WHERE f <> 'NA') FROM cur LEFT JOIN f USING (CRASH_ID) GROUP BY CRASH_ID, fatal
"""


def expected_combinations(crashes):
    """Made from (is fatal, factors) pairs by listing all subsets."""
    every, fatal = Counter(), Counter()
    for is_fatal, found in crashes:
        for size in range(2, len(found or ()) + 1):
            for subset in combinations(sorted(found), size):
                every[subset] += 1
                fatal[subset] += is_fatal
    n_fatal = sum(is_fatal for is_fatal, _ in crashes)
    return {
        (" + ".join(c), len(c), n, every[c], n / every[c]) for c, n in fatal.items() if n >= 2 and 100 * n >= n_fatal
    }


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_combinations_of_the_tables(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    expected = expected_combinations(duckdb_rows(data_dir, CRASH_FACTORS_SQL)[1])
    found = factors.factor_combinations(spark, data_dir).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert expected or folder == "odd_dir"


@pytest.mark.parametrize("n_fatal", [0, 1, 2, 199, 200, 201, 300])
def test_share_of_fatal_crashes_is_exact(spark, n_fatal):
    rows = [(i, i < n_fatal, ["A", "B", "C"][: 2 + (i == 0)] if i < 2 or i > 296 else None) for i in range(320)]
    frequent = factors.frequent_combinations(spark.createDataFrame(rows, "CRASH_ID long, is_fatal boolean, factors array<string>"))
    assert {tuple(r) for r in frequent.collect()} == expected_combinations([r[1:] for r in rows])

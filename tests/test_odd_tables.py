"""Every job with reference SQL over the small tables full of awkward rows.

The ``odd`` folder next to the scale folders holds the same tables with null
taxis and clocks, repeated pings, repeated registry keys and copied state
rows.  Each job must agree with its reference SQL there as well.
"""

import os

import pytest

from fleetlens.plans import  state
from tests.oracle import assert_same_rows, duck_rows, rows_of
from tests.test_state import _dump_keys, unrolled_fold_sql


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


def test_incremental_rollup_matches_unrolled_fold_on_odd_rows(spark, odd):
    df = state.incremental_rollup(spark, odd)
    assert_same_rows(rows_of(df), duck_rows(odd, unrolled_fold_sql(_dump_keys(odd))), df.columns)


def test_carried_state_matches_unrolled_fold_on_odd_rows(spark, odd):
    df = state.carried_state(spark, odd)
    assert_same_rows(rows_of(df), duck_rows(odd, unrolled_fold_sql(_dump_keys(odd), output="state")), df.columns)

"""Test that every query expressible in SQL returns the same rows as its reference statement."""

from functools import partial

import pytest

from tests.awkward_recordings import write_awkward_recordings
from tests.catalogue import SQL_STATEMENTS, assert_matches_statement, side_by_side
from tests.support import write_recordings


@pytest.fixture(scope="module", params=["recorded", "awkward", "empty"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "recorded":
        return str(data_root / "sf0.001")
    write_dataset = (
        write_awkward_recordings if request.param == "awkward" else write_recordings
    )
    return write_dataset(tmp_path_factory.mktemp(request.param))


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    compare = partial(assert_matches_statement, data_dir=data_dir)
    with side_by_side(request, spark, compare) as futures:
        yield futures


@pytest.mark.parametrize("name", sorted(SQL_STATEMENTS))
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()

"""Dashboard views rolled up from one grouped pass equal the views computed one by one."""

from __future__ import annotations

import pytest

from corridorlens.plans import dashboard
from tests.helpers import rows_of


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rollup_views_equal_direct_views(spark, data_root, folder):
    s = dashboard.selection_input(spark, f"{data_root}/{folder}")
    rolled = dashboard.dashboard_tables(s)
    direct = dashboard.direct_dashboard_tables(s)
    assert set(rolled) == set(direct)
    for name in rolled:
        assert rolled[name].columns == direct[name].columns, name
        assert rows_of(rolled[name].collect()) == rows_of(direct[name].collect()), name
        # the ordered output agrees too
        assert [tuple(r) for r in rolled[name].collect()] == [tuple(r) for r in direct[name].collect()], name

"""Test that audits of staged exports read product IDs without scanning every cell."""

import pytest

from shelfpulse.operators import exports
from shelfpulse.sources.sheets import read_sheets
from shelfpulse.workspace import stage
from tests.shop import EXPORT_CSV, EXPORT_PATH, FIRST, SECOND
from tests.support import make_files_df, get_executed_plan


@pytest.mark.parametrize(
    "audit",
    [exports.export_products, exports.products_of_named_week, exports.export_lines],
)
def test_audits_of_staged_exports_prune_rows_column(spark, audit):
    sheets_df = read_sheets(make_files_df(spark, {EXPORT_PATH: EXPORT_CSV}))
    products_df = audit(stage(exports.add_column_layout(sheets_df, {})))
    assert sorted(row.asin for row in products_df.collect()) == [FIRST, SECOND]
    assert "rows#" not in get_executed_plan(products_df)

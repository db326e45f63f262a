"""Tests for reconciling sold units with declared units, using synthetic articles."""

from __future__ import annotations

from material_ledger.plans.sales import sales_reconciliation
from tests.builders import article, fact, label, write_tables
from tests.compare import assert_rows


def sale(
    article_id: int, sales_qty: int | None, despatch_qty: int | None, **kwargs: str
) -> dict:
    return fact(article_id, despatch_qty, **kwargs) | {
        "actualised_sales_qty": sales_qty
    }


def test_reconciliation_itemises_differences_between_sold_and_declared_units(
    spark, tmp_path
):
    source = write_tables(
        tmp_path,
        articles=[article(1, 333), article(2, None), article(3, mcc_3_name="Unlisted")],
        article_properties=[label(1, "60% katoen, 25% wol, 15% glitter")],
        article_day=[
            *(
                sale(1, *units)
                for units in [(10, 7), (4, None), (None, 2), (None, None)]
            ),
            sale(1, 5, None, country="BE"),
            sale(1, 9, 9, day="2024-12-31"),
            *[sale(2, 1, -1)] * 2,
            sale(3, 1, 1),
        ],
    )
    assert_rows(
        sales_reconciliation(spark, source),
        [
            (1, "NL", "matched", 14, 4, 3, 2, 9, 1.80 + 0.75, 4 * 0.333 * 0.85),
            (1, "BE", "matched", 5, 5, 0, 0, 0, 0.0, 5 * 0.333 * 0.85),
            (2, "NL", "unmatched", 2, 0, 4, 0, -2, 0.0, 0.0),
        ],
    )

"""A fact that lost or gained rows does not pass for what landed."""

from martwright.plans import pipeline, reconciliation
from martwright.sources.warehouse import Warehouse
from tests.helpers import raw_frame


def test_difference_from_the_stored_fact_is_reported(spark, scratch, caplog):
    first = [("a", "2024-01-01", "C1", "S1", "EMEA", 10.0, 1, "Web", "R1")] * 2 + [("b", "2024-01-01", "C1", "S1", "EMEA", -1.0, 1, "Web", "R1")]
    later = [("a", "2024-01-01", "C1", "S1", "EMEA", 12.0, 1, "Web", "R1"), ("c", "2024-01-02", None, None, None, 5.0, None, None, None)]
    loaded = raw_frame(spark, first, "2024-01-02T01:00:00")
    wh = Warehouse.create(spark, scratch)
    pipeline.load_star_schema(wh, loaded)
    ledger = reconciliation.landing_ledger(loaded)
    assert [tuple(r)[1:] for r in ledger.collect()] == [(3, 1, 1, 0, 1, 10.0, 10.0)]
    assert reconciliation.unaccounted(wh, ledger) == (0, 0.0) and not caplog.records

    ledger = reconciliation.landing_ledger(loaded.unionByName(raw_frame(spark, later, "2024-01-03T01:00:00")))
    assert sorted(tuple(r)[1:] for r in ledger.collect()) == [(2, 0, 0, 0, 2, 0.0, 17.0), (3, 1, 1, 1, 0, 20.0, 0.0)]
    assert reconciliation.unaccounted(wh, ledger) == (-1, -7.0)
    assert "differs" in caplog.text

"""Normal form used to find spelling variants."""

from martwright.functions.text import normal_form_text
from martwright.operators.profiling import spelling_variants
from tests.helpers import raw_frame


def test_normal_form():
    assert normal_form_text("　 ＡＢＣ\t") == "abc"
    assert normal_form_text("Straße") == "strasse"
    assert normal_form_text(" ") == ""


def test_spelling_variants_group_case_and_space(spark):
    regions = ["EMEA", "emea", " EMEA ", "EMEA", "APAC", None]
    rows = [(f"t{i}", "2024-01-01 10:00:00", "c", "p", r, 1.0, 1, "Web", "r") for i, r in enumerate(regions)]
    got = [(r.column_name, r.normal_form, r.spellings, r.rows)
           for r in spelling_variants(raw_frame(spark, rows, "2024-01-02 01:00:00")).collect()]
    assert got == [("region", "emea", 3, 4)]


def test_spelling_variants_match_brute_force(spark, data_dir):
    import os

    import pandas as pd

    from martwright.plans import jobs

    base = os.path.join(data_dir, "sf0.001")
    raw = pd.read_parquet(os.path.join(base, "raw_transactions.parquet"))
    expected = {}
    for col in ("customer_id", "product_sku", "region", "channel"):
        values = raw[col].dropna()
        forms = values.map(normal_form_text)
        frame = pd.DataFrame({"value": values, "form": forms})
        frame = frame[frame["form"] != ""]
        for form, group in frame.groupby("form"):
            if group["value"].nunique() >= 2:
                expected[(col, form)] = (group["value"].nunique(), len(group))
    got = {(r.column_name, r.normal_form): (r.spellings, r.rows) for r in jobs.spelling_variants(spark, base).collect()}
    assert got == expected

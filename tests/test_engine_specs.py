"""Missing engine figures, on rows made up for the tests."""

from carlake.operators.engine_specs import fill_missing_engine_specs
from carlake.schema import CLEANED_COLUMNS
from tests.builders import stored_listings


def car(name, power=None, year="2018", engine="I4", make="velt", **more):
    return {"vin": name, "power": power, "year": year, "engine_type": engine, "make_name": make, "model_name": "q", **more}


def test_the_lower_median_of_the_same_year_then_of_all_years(spark):
    rows = [car("a", 100.0), car("b", 130.0), car("b2", 130.0), car("c", 110.0), car("zero", 0.0), car("nan", float("nan")), car("minus", -5.0),
            car("old", None, "1999"), car("older", 400.0, "1998"), car("other", None, engine="V6"), car("nobody", None, make=None),
            car("known", 1.0, make=None), car("small", 90.0, "2001", engine_cylinders=4), car("all", None, "2001", torque=0.0)]
    filled = fill_missing_engine_specs(stored_listings(spark, rows))
    found = {r.vin: (r.power, r.engine_cylinders, r.filled) for r in filled.collect()}
    # 2018 has 100, 110, 130 and 130; all years have 90 and 400 as well.
    assert {k: found[k] for k in ("zero", "nan", "minus")} == dict.fromkeys(("zero", "nan", "minus"), (110.0, 4, ["engine_cylinders", "power"]))
    assert found["old"] == (110.0, 4, ["engine_cylinders", "power"]) and found["all"] == (90.0, 4, ["engine_cylinders", "power"])
    assert found["other"] == (None, None, []) and found["nobody"] == (None, None, []) and found["small"] == (90.0, 4, [])
    again = fill_missing_engine_specs(filled.select(*CLEANED_COLUMNS))
    assert {r.vin: r.power for r in again.collect()} == {k: v[0] for k, v in found.items()}
    assert again.where("size(filled) > 0").isEmpty()


def test_repeated_rows_and_missing_years(spark):
    rows = [car("a", 100.0), car("a", 100.0), car("b", None, None), car("b", None, None)]
    found = sorted((r.vin, r.power, r.year) for r in fill_missing_engine_specs(stored_listings(spark, rows)).collect())
    assert found == [("a", 100.0, "2018")] * 2 + [("b", 100.0, None)] * 2
    assert fill_missing_engine_specs(stored_listings(spark, [])).isEmpty()

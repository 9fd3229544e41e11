"""Spellings and column profiles on hand-worked rows, made up for the tests."""

from haulcast.plans import catalog, labels
from haulcast.sources.tables import LOADS_SCHEMA


def test_each_label_has_one_spelling(spark):
    stored = [("St. Paul", "ST. PAUL", "flat bed"), ("St.  Paul", "st. paul", "FLATBED"), ("St. Paul ", "Flat Bed", "Flatbed "), (" Köln", None, "Flatbed")]
    columns = {"pickup": 0, "delivery": 1, "equipment": 2}
    rows = [tuple(said[columns[c]] if c in columns else None for c in LOADS_SCHEMA.names) for said in stored]
    loads = spark.createDataFrame(rows, LOADS_SCHEMA)
    found = labels.with_one_spelling(loads, labels.spellings(loads)).select(*columns, "labels_changed").collect()
    flat = "Flatbed"
    assert sorted(map(tuple, found), key=str) == sorted(
        [("St. Paul", "St. Paul", flat, True), ("St. Paul", "St. Paul", flat, True), ("St. Paul", "Flat Bed", flat, True), ("Köln", None, flat, True)], key=str
    )


def test_new_columns_and_types_are_profiled(spark, tmp_path):
    rows = [(1, 1.0, "b", b"x", [1], True), (2, float("nan"), "a", b"x", [1], None), (2, None, "", None, [2], True), (None, -0.0, "a", None, None, True), (5, 0.0, "b", None, None, True)]
    spark.createDataFrame(rows, "`odd.name` int, d double, t string, raw binary, many array<int>, ok boolean").write.parquet(f"{tmp_path}/made_up.parquet")
    found = {r["column_name"]: r for r in catalog.profile_tables(spark, str(tmp_path), ["made_up"]).collect()}
    assert {c: (r["kind"], r["n_missing"], r["n_distinct"], r["top"], r["freq"]) for c, r in found.items()} == {
        "odd.name": ("numeric", 1, 3, None, None), "d": ("numeric", 2, 2, None, None), "t": ("text", 0, 3, "a", 2),
        "raw": ("other", 3, 1, None, None), "many": ("other", 2, 2, None, None), "ok": ("other", 1, 1, None, None),
    }
    assert (found["odd.name"]["mean"], found["odd.name"]["max"], found["t"]["mean"]) == (2.5, 5.0, None)
    empty = catalog.profile_columns(spark.createDataFrame([], "a int, b string")).select("n_rows", "n_distinct", "std", "top").collect()
    assert set(map(tuple, empty)) == {(0, 0, None, None)}

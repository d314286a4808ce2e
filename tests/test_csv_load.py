"""CSV loading: the export dialect, validation reasons, and loading each file once.

Every record below is made up for the test.
"""

from __future__ import annotations

import csv
import datetime
import io
import os
from decimal import Decimal

from pyspark.sql import types as T

from salesmart.schemas import WIDE_COLUMNS, WIDE_NAMES
from salesmart.sources import csv_load


def base_record(i: int) -> list[str]:
    """A valid record as 50 raw fields."""
    out = []
    for name, dtype, limit in WIDE_COLUMNS:
        kind = dtype.simpleString()
        if name == "id":
            out.append(str(i))
        elif kind == "int":
            out.append("3")
        elif kind.startswith("decimal"):
            out.append("1.5")
        elif kind == "date":
            out.append("2021-05-04")
        else:
            out.append(f"v{i}")
    return out


def render(fields: list[str], quoted: set[int] = frozenset()) -> str:
    """One CSV record; fields in ``quoted`` (or needing it) are quoted, quotes doubled."""
    parts = []
    for k, f in enumerate(fields):
        if k in quoted or any(ch in f for ch in ',"\n'):
            parts.append('"' + f.replace('"', '""') + '"')
        else:
            parts.append(f)
    return ",".join(parts)


def write_file(folder: str, name: str, records: list[str], header: str | None = None) -> None:
    header = header if header is not None else ",".join(f"col{k}" for k in range(50))
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(header + "\n")
        for r in records:
            fh.write(r + "\n")


def col(name: str) -> int:
    return WIDE_NAMES.index(name)


def test_dialect_and_reasons(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    recs = []
    r1 = base_record(1)
    r1[col("product_description")] = 'a, "b"\nc'
    r1[col("customer_country")] = ""          # unquoted empty: null
    r1[col("store_state")] = ""               # quoted below: empty string
    r1[col("sale_date")] = "5/4/2021"
    r1[col("product_price")] = "1.005"
    r1[col("id")] = " 12 "
    recs.append(render(r1, quoted={col("store_state")}))
    bad = {
        2: ("product_price", "100000000.00"),
        3: ("sale_date", "2/30/2021"),
        4: ("customer_age", "zz"),
        5: ("product_size", "x" * 51),
        6: ("product_weight", ""),            # quoted empty in a number column
    }
    for i in range(2, 7):
        r = base_record(i)
        name, value = bad[i]
        r[col(name)] = value
        recs.append(render(r, quoted={col(name)} if value == "" else set()))
    recs.append(render(base_record(7)[:49]))
    recs.append(render(base_record(8) + ["extra"]))
    write_file(src, "export (1).csv", recs)
    write_file(src, "export (2).csv", [render(base_record(9))], header="totally,different")

    parsed = csv_load.parse_files(spark, src)
    ok = {(r.file_name, r.line_no): r for r in csv_load.accepted(parsed).collect()}
    bad_rows = {(r.file_name, r.line_no): r.reason for r in csv_load.rejected(parsed).collect()}
    assert set(ok) == {("export (1).csv", 1), ("export (2).csv", 1)}
    assert bad_rows == {
        ("export (1).csv", 2): "product_price",
        ("export (1).csv", 3): "sale_date",
        ("export (1).csv", 4): "customer_age",
        ("export (1).csv", 5): "product_size",
        ("export (1).csv", 6): "product_weight",
        ("export (1).csv", 7): "field_count",
        ("export (1).csv", 8): "field_count",
    }
    first = ok[("export (1).csv", 1)]
    assert first.product_description == 'a, "b"\nc'
    assert first.customer_country is None
    assert first.store_state == ""
    assert first.sale_date == datetime.date(2021, 5, 4)
    assert first.product_price == Decimal("1.01")
    assert first.id == 12
    assert ok[("export (2).csv", 1)].id == 9


def test_batch_load_takes_each_file_once(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    write_file(src, "a.csv", [render(base_record(i)) for i in range(1, 4)])
    target = os.path.join(scratch, "out")
    loaded, added = csv_load.csv_batch_load(spark, src, target)
    assert added == 3
    loaded, added = csv_load.csv_batch_load(spark, src, target)
    assert added == 0 and loaded.count() == 3
    write_file(src, "b.csv", [render(base_record(i)) for i in range(1, 3)])
    loaded, added = csv_load.csv_batch_load(spark, src, target)
    assert added == 2 and loaded.count() == 5


def test_python_csv_agrees_on_field_split(spark, scratch):
    """Spark's parse of quoted fields equals Python's csv module on the same text."""
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    r = base_record(1)
    r[col("product_description")] = 'x "y", z\n\nw'
    r[col("product_name")] = "Ä Ω 猫"
    line = render(r)
    write_file(src, "a.csv", [line])
    want = next(csv.reader(io.StringIO(line)))
    got = csv_load.accepted(csv_load.parse_files(spark, src)).first()
    assert got.product_description == want[col("product_description")]
    assert got.product_name == want[col("product_name")]


def test_strict_mode_raises_with_reasons(spark, scratch):
    import pytest
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    bad = base_record(2)
    bad[col("customer_age")] = "zz"
    write_file(src, "a.csv", [render(base_record(1)), render(bad), render(base_record(3)[:10])])
    with pytest.raises(csv_load.InvalidRecords) as err:
        csv_load.require_valid(csv_load.parse_files(spark, src))
    assert err.value.counts == {"customer_age": 1, "field_count": 1}
    good = os.path.join(scratch, "good")
    os.makedirs(good)
    write_file(good, "a.csv", [render(base_record(1))])
    assert csv_load.require_valid(csv_load.parse_files(spark, good)).count() == 1


def test_same_file_name_in_two_folders(spark, scratch):
    for sub in ("x", "y"):
        os.makedirs(os.path.join(scratch, "in", sub))
    write_file(os.path.join(scratch, "in", "x"), "a.csv", [render(base_record(i)) for i in (1, 2)])
    write_file(os.path.join(scratch, "in", "y"), "a.csv", [render(base_record(i)) for i in (3, 4, 5)])
    reader = spark.read.option("recursiveFileLookup", "true")
    rows = csv_load.accepted(csv_load.validate(csv_load.number_records(
        csv_load.read_raw(reader, os.path.join(scratch, "in"))))).collect()
    by_id = {r.id: r.line_no for r in rows}
    assert by_id == {1: 1, 2: 2, 3: 1, 4: 2, 5: 3}


def test_dates_are_tried_only_in_the_format_of_their_separator(spark):
    texts = ["2021-05-04", "5/4/2021", "12/31/2021", "2021/05/04", "5-4-2021", "2021-02-30", "2/30/2021",
             "5/4-2021", "20210504", "soon", "", None]
    day = datetime.date(2021, 5, 4)
    converted = csv_load._converted("sale_date", T.DateType())
    rows = spark.createDataFrame([(t,) for t in texts], "sale_date string").select(converted.alias("day")).collect()
    assert [r.day for r in rows] == [day, day, datetime.date(2021, 12, 31)] + [None] * 9
    assert "contains(sale_date, '-')" in str(converted) and "contains(sale_date, '/')" in str(converted)

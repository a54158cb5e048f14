"""Knowledge bases and exports that arrive as files. All texts are made up for the tests."""

import pytest
from caseflow.plans import labelled
from caseflow.sources import csv_io, folders


AWKWARD = [("b", "x", None), (None, "billing", ""), ("a,\"b\"\r\nline\n\ntwo ", "refund", "happy"), ("", None, "angry"), ("NA", "x", "y"), ("\\N", "x", "z"), ("b", "later", "later"),
           (" b", "x", "y"), ("B", "x", "y"), (None, "later", None), ("é ", "Billing", "y"), ("a,\"b\"\r\nline\n\ntwo ", "later", "later"), ("", "later", None), ("\\N", "later", None)]


@pytest.mark.parametrize("cuts", [[0, 14], [0, 1, 3, 7, 14], list(range(15))])
def test_the_first_row_of_an_export_stays_however_it_is_cut(spark, tmp_path, cuts):
    rows = AWKWARD
    (tmp_path / "export").mkdir()
    for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
        part = tmp_path / f"part{number}"
        csv_io.write_messages(spark.createDataFrame(rows[a:b], folders.EXPORT).coalesce(1), str(part))
        # Later files are larger or smaller than earlier ones, so sizes do not give the order.
        next(part.glob("*.csv")).rename(tmp_path / "export" / f"export {number:03d}.csv")
    clean = labelled.dedupe_export(spark, str(tmp_path / "export"), str(tmp_path / "out"))
    first = {}
    for row in rows:
        first.setdefault(row[0], row)
    assert sorted(map(tuple, clean.collect()), key=repr) == sorted(first.values(), key=repr)
    report = spark.read.parquet(str(tmp_path / "out" / "dedupe_report")).first()
    assert (report["rows_before"], report["remaining"]) == (len(rows), len(first))

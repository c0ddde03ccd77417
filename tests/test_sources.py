"""Readers: typed ledger conversion, delimited text, per-ticker price files."""

import datetime as dt

from statframe.sources import read_delimited, read_price_files, type_store_rows
from statframe.sources.ledger import LEDGER_COLUMNS
from tests.compare import assert_same_rows


def test_type_store_rows_conversions(spark):
    rows = [
        ("1", "1", "2021-01-04", " 5263.0 ", "725", "1", "0", "0", "1"),
        ("Store", "DayOfWeek", "Date", "Sales", "Customer", "Open", "Promo", "StateHoliday", "SchoolHoliday"),
        (" 17", "+2", "05.01.2021", "n/a", "-7.9", "1.", "99999999999", "a", None),
        ("3", None, "2021-01-05", "-12", "", "x", "0", " P ", "0"),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LEDGER_COLUMNS))
    got = type_store_rows(raw).collect()
    assert_same_rows(got, [
        ("2021-01-04", 1, 1, 725, 0, 1, "0", "1", 5263.0, "725"),
        ("05.01.2021", 17, 2, -7, None, None, "a", None, None, "-7.9"),
        ("2021-01-05", 3, None, None, 0, None, " P ", "0", -12.0, ""),
    ])


def test_read_delimited_drops_repeated_headers_and_keeps_quoted_text(spark, tmp_path):
    header = ",".join(LEDGER_COLUMNS)
    a = "\n".join([
        header,
        '1,1,2021-01-04,100,"10,5",1,0,0,1',
        '2,1,2021-01-04,,"say ""hi""",1,0,0,1',
        header,
        '3,2,2021-01-05,7,"two\nlines",1,0,,1',
    ]) + "\n"
    b = "\n".join([header, '4,3,2021-01-06," 8 ",9,1,0,0,0']) + "\n"
    (tmp_path / "a.csv").write_text(a)
    (tmp_path / "b.csv").write_text(b)
    got = read_delimited(spark, str(tmp_path)).collect()
    assert_same_rows(got, [
        ("1", "1", "2021-01-04", "100", "10,5", "1", "0", "0", "1"),
        ("2", "1", "2021-01-04", None, 'say "hi"', "1", "0", "0", "1"),
        ("3", "2", "2021-01-05", "7", "two\nlines", "1", "0", None, "1"),
        ("4", "3", "2021-01-06", " 8 ", "9", "1", "0", "0", "0"),
    ])


def test_read_price_files_names_ticker_and_adjusted_close(spark, tmp_path):
    head = "Date,Open,High,Low,Close,Volume,Adj Close\n"
    (tmp_path / "AAA.csv").write_text(head + "2023-01-03,1.5,2,1,1.75,100,1.7\n2023-01-02,1,1,1,1,,\n")
    (tmp_path / "BBB.csv").write_text(head + "2023-01-03,10,11,9,10.5,0,10.25\n")
    got = read_price_files(spark, str(tmp_path)).collect()
    assert_same_rows(got, [
        ("AAA", dt.date(2023, 1, 3), 1.5, 2.0, 1.0, 1.75, 100, 1.7),
        ("AAA", dt.date(2023, 1, 2), 1.0, 1.0, 1.0, 1.0, None, None),
        ("BBB", dt.date(2023, 1, 3), 10.0, 11.0, 9.0, 10.5, 0, 10.25),
    ])


def test_read_csv_with_schema_and_catalog_table(spark, tmp_path):
    from statframe.sources import read_catalog_table, read_csv

    (tmp_path / "p.csv").write_text("Date,Adj Close\n2023-01-03,1.5\n2023-01-04,\n")
    df = read_csv(spark, str(tmp_path / "p.csv"), "Date date, AdjClose double")
    assert_same_rows(df.collect(), [(dt.date(2023, 1, 3), 1.5), (dt.date(2023, 1, 4), None)])
    df.createOrReplaceTempView("prices_for_test")
    t = read_catalog_table(spark, "prices_for_test", ["AdjClose"])
    assert t.columns == ["AdjClose"] and t.count() == 2

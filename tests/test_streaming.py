"""Streaming jobs survive restarts: progress is kept, so rows arriving in
later runs are added once and re-running adds nothing."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from statframe.streaming import jobs as streams
from tests.compare import assert_same_rows

LEDGER = ["Store", "DayOfWeek", "Date", "Sales", "Customer", "Open", "Promo", "StateHoliday", "SchoolHoliday"]


def _ledger_rows():
    return [
        ["1", "1", "2021-01-04", "100", "10", "1", "0", "0", "1"],
        LEDGER,  # a header line repeated inside the data
        [" 2", "1", "2021-01-04", "100.0", "n/a", "1", "1", "p", "0"],
        ["3", "2", "05.01.2021", None, "", "0", "0", "0", "0"],
        ["1", "1", "2021-01-04", "100", "10", "1", "0", "0", "1"],
        ["2", "3", "2021-01-06", "-7.5", "12", "1", None, "0", "0"],
    ]


def _write(folder, name, rows, schema):
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
    pq.write_table(table, f"{folder}/{name}")


def test_ingest_resumes_without_loss_or_repeats(spark, tmp_path):
    data = tmp_path / "src"
    src = data / "store_days.parquet"
    src.mkdir(parents=True)
    schema = pa.schema([(c, pa.string()) for c in LEDGER])
    rows = _ledger_rows()
    _write(src, "store_days_0.parquet", rows[:3], schema)
    out = str(tmp_path / "out")
    first = streams.store_days_stream_ingest(spark, str(data), out_dir=out).count()
    assert first == 2
    _write(src, "store_days_1.parquet", rows[3:], schema)
    again = streams.store_days_stream_ingest(spark, str(data), out_dir=out)
    assert again.count() == 5
    assert streams.store_days_stream_ingest(spark, str(data), out_dir=out).count() == 5
    counts = streams.sales_value_counts_stream(spark, str(data), out_dir=str(tmp_path / "vc"))
    assert_same_rows(counts.collect(), [(100.0, 3), (None, 1), (-7.5, 1)])


def test_receipt_streams_count_resent_receipts_once(spark, tmp_path):
    data = tmp_path / "src"
    src = data / "receipts.parquet"
    src.mkdir(parents=True)
    schema = pa.schema([("id", pa.int64()), ("store", pa.int64()), ("ts", pa.timestamp("us")),
                        ("values", pa.float64()), ("gross_values", pa.float64())])
    t = dt.datetime(2021, 3, 1, 9, 0)
    early = [
        [1, 7, t, 10.0, 11.0],
        [2, 7, t, None, 5.0],
        [3, None, t, float("nan"), None],
    ]
    late = [
        [1, 7, t, 10.0, 11.0],                              # re-sent copy of receipt 1
        [4, 7, t - dt.timedelta(days=20), 30.0, 30.0],      # arrives weeks after its till day
    ]
    _write(src, "receipts_0.parquet", early, schema)
    out = str(tmp_path / "daily")
    streams.receipt_daily_totals_stream(spark, str(data), out_dir=out).collect()
    _write(src, "receipts_1.parquet", late, schema)
    daily = streams.receipt_daily_totals_stream(spark, str(data), out_dir=out).collect()
    assert_same_rows(daily, [
        (7, dt.date(2021, 3, 1), 2, 1, 10.0),
        (None, dt.date(2021, 3, 1), 1, 0, 0.0),
        (7, dt.date(2021, 2, 9), 1, 1, 30.0),
    ])
    summ = streams.receipt_summary_stream(spark, str(data), out_dir=str(tmp_path / "s")).collect()
    assert_same_rows(summ, [(7, 2, 40.0, 20.0, 10.0, 30.0), (None, 0, 0.0, None, None, None)])
    q = streams.receipt_quartiles_stream(spark, str(data), out_dir=str(tmp_path / "q")).collect()
    assert_same_rows(q, [(7, 2, 10.0, 10.0, 30.0)])


def test_work_dir_comes_from_the_session(spark):
    from statframe.session import work_dir

    d = work_dir(spark)
    assert d and d == work_dir(spark)
    assert d.rstrip("/") == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_streams_read_folder_tables_and_only_the_named_table(spark, tmp_path):
    schema = pa.schema([(c, pa.string()) for c in LEDGER])
    rows = [r for r in _ledger_rows() if r != LEDGER]
    (tmp_path / "file").mkdir()
    _write(tmp_path / "file", "store_days.parquet", rows, schema)
    _write(tmp_path / "file", "store_days_archive.parquet", rows, schema)
    folder = tmp_path / "folder" / "store_days.parquet"
    folder.mkdir(parents=True)
    _write(folder, "part-0.parquet", rows[:2], schema)
    _write(folder, "part-1.parquet", rows[2:], schema)
    read = [
        streams.store_days_stream_ingest(spark, str(tmp_path / kind), out_dir=str(tmp_path / f"out_{kind}"))
        for kind in ("file", "folder")
    ]
    assert read[0].count() == len(rows)
    assert_same_rows(read[0].collect(), [tuple(r) for r in read[1].collect()])

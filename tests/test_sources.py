"""Reading delivered files from storage into listing and line tables.

The files are written by the test; their content is made up.
"""

import gzip
import hashlib
import os

from pyspark.sql import functions as F

from tickline.operators import catalog, reports
from tickline.sources import files as S

HEADER = ("SYMBOL, SERIES, DATE1, PREV_CLOSE, OPEN_PRICE, HIGH_PRICE, LOW_PRICE, LAST_PRICE, CLOSE_PRICE, "
          "AVG_PRICE, TTL_TRD_QNTY, TURNOVER_LACS, NO_OF_TRADES, DELIV_QTY, DELIV_PER")


def _write(path, text, compress=True):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = gzip.compress(text.encode()) if compress else text.encode()
    with open(path, "wb") as f:
        f.write(data)
    return hashlib.sha256(data).hexdigest()


def test_delivered_files_to_lines_and_staging(spark, tmp_path):
    root = str(tmp_path / "drop")
    row = "AAA, EQ, 02-Jan-2024, 10, 10, 11, 9, 10, 10.5, 10, 100, 1, 1, -, -"
    h1 = _write(f"{root}/reports/seg/bhav_02012024.csv.gz", f"{HEADER}\n{row}\n")
    _write(f"{root}/reports/seg/bhav_02012024_copy.csv.gz", f"{HEADER}\n{row.replace('10.5', '10.50')}\n")
    _write(f"{root}/reports/seg/bhav_03012024.csv.gz", f"{HEADER}\n")
    open(f"{root}/reports/seg/bhav_04012024.csv.gz", "wb").close()
    with open(f"{root}/reports/seg/bhav_05012024.csv.gz", "wb") as f:
        f.write(gzip.compress(f"{HEADER}\n{row}\n".encode())[:25])
    listing, lines = S.delivered_files(spark, root, "reports/*/*.csv.gz", "daily_report")
    got = {r["file_name"]: r for r in listing.collect()}
    assert len(got) == 5
    assert got["reports/seg/bhav_02012024.csv.gz"]["content_sha256"] == h1
    assert got["reports/seg/bhav_04012024.csv.gz"]["size_bytes"] == 0
    per_file = {r["file_name"]: r["n"] for r in lines.groupBy("file_name").agg(F.count("*").alias("n")).collect()}
    assert per_file["reports/seg/bhav_02012024.csv.gz"] == 2
    assert per_file["reports/seg/bhav_03012024.csv.gz"] == 1
    assert "reports/seg/bhav_04012024.csv.gz" not in per_file
    assert "reports/seg/bhav_05012024.csv.gz" not in per_file
    verdicts = {r["file_name"]: r["verdict"] for r in reports.staging_verdicts(listing, lines)[0].collect()}
    assert verdicts["reports/seg/bhav_02012024.csv.gz"] == "KEPT"
    assert verdicts["reports/seg/bhav_02012024_copy.csv.gz"] == "SKIPPED"
    assert verdicts["reports/seg/bhav_03012024.csv.gz"] == "NO_ROWS"
    assert verdicts["reports/seg/bhav_04012024.csv.gz"] == "FAILED"
    assert verdicts["reports/seg/bhav_05012024.csv.gz"] == "FAILED"


def test_price_and_symbol_list_csv(spark, tmp_path):
    p = str(tmp_path / "prices.csv")
    cols = ("exchange,symbol,trade_date,open_price,high_price,low_price,close_price,volume_qty,currency,"
            "price_basis,source_name,source_file,source_hash,ingested_at,run_id,dataset_version")
    _write(p, cols + "\nNSE,AAA,2024-01-02,10,11,9,10.5,100,INR,raw,s,f,,2024-01-02T10:00:00+05:30,r,v1\n"
           "NSE,BBB,2024-01-02,-,11,9,10.5,100,INR,raw,s,f,,2024-01-02T10:00:00+05:30,r,v1\n", compress=False)
    df = S.read_price_csv(spark, p)
    rows = {r["symbol"]: r for r in df.collect()}
    assert str(rows["AAA"]["close_price"]) == "10.50000000" and rows["BBB"]["open_price"] is None
    lp = str(tmp_path / "lists" / "mine.csv")
    _write(lp, "symbol\n aaa \nBBB\n", compress=False)
    lists = catalog.parse_watchlists(S.read_symbol_lists(spark, str(tmp_path / "lists"))).collect()
    assert sorted(r["symbol"] for r in lists) == ["AAA", "BBB"] and all(r["usable"] for r in lists)

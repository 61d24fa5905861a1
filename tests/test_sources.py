"""File sources: report exports with preamble lines, read on executors."""

from __future__ import annotations

import os

from visitspark.session import scratch_path
from visitspark.sources.report import parse_report, read_report_exports


def test_report_exports_find_columns_by_header(spark):
    folder = scratch_path(spark, "report-exports")
    # Made-up export files: preamble lines of any content, headers in different orders, quoted cells, short and empty lines.
    files = {
        "split=train/a.csv": 'Client Id,Sessions\n\n"#"\n\n\n\n\nClient Id,Sessions,Avg. Session Duration,Bounce Rate,Revenue,Transactions,'
                             'Goal Conversion Rate\n123.456,2,01:02:59,12.50%,"$1,234.50",1,3.00%\n789.1000\n\n',
        "split=test/b.csv": '#\r\n' * 6 + 'Revenue,"Landing ""Page"", all",Client Id,Bounce Rate\r\n"$5.00","/a,""b""",1.7,\r\n,x,1.2.3,100.00%,9\r\n',
    }
    for name, body in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path))
        with open(path, "w", newline="") as fh:
            fh.write(body)
    want = [(False, None, None, None, 100.0, 0.0, None, None), (False, 7, None, None, None, 5.0, None, None),
            (True, 456, 2, 62, 12.5, 1234.5, 1, 3.0), (True, 1000, None, None, None, 0.0, None, None)]
    whole = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (whole, "40b"):  # in blocks smaller than a line, too
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            got = parse_report(read_report_exports(spark, folder)).collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", whole)
        assert sorted(map(tuple, got), key=lambda r: (r[0], r[1] or 0)) == want

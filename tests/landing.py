"""Writing a few landed order files for streaming tests: one CSV per source
file at its relative path, modified at its landing time. NULL is an unquoted
empty field and empty text a quoted one."""

import csv
import os

import duckdb

from salesmart.schemas import ORDER_PAYLOAD


def land_orders(root: str, store: str, first: int = 0, count: int = 30) -> int:
    rows = duckdb.sql(
        f"SELECT {', '.join(ORDER_PAYLOAD)}, source_file, epoch(landed_at) FROM "
        f"read_parquet('{root}/raw_orders.parquet')"
    ).fetchall()
    files = {}
    for r in rows:
        files.setdefault((r[8], r[7]), []).append(r[:7])
    written = 0
    for (ts, source_file), recs in sorted(files.items())[first : first + count]:
        path = store + source_file
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            w = csv.writer(fh, quoting=csv.QUOTE_NOTNULL)
            w.writerow(ORDER_PAYLOAD)
            w.writerows(recs)
        os.utime(path, (ts, ts))
        written += len(recs)
    return written

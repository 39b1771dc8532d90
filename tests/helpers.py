"""Small files built by the tests themselves."""

from __future__ import annotations

import gzip
import os

TRIP_HEADER = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]


def trip_line(i: int, **over) -> dict:
    row = {
        "VendorID": str(1 + i % 2), "tpep_pickup_datetime": f"2024-01-{1 + i % 28:02d} 0{i % 10}:00:00",
        "tpep_dropoff_datetime": f"2024-01-{1 + i % 28:02d} 0{i % 10}:12:00",
        "passenger_count": str(i % 5), "trip_distance": f"{i % 20}.5", "RatecodeID": "1",
        "store_and_fwd_flag": "N", "PULocationID": str(1 + i % 7), "DOLocationID": str(1 + i % 5),
        "payment_type": "1", "fare_amount": f"{10 + i}.25", "extra": "0.5", "mta_tax": "0.5",
        "tip_amount": "1.0", "tolls_amount": "0.0", "improvement_surcharge": "0.3",
        "total_amount": f"{12 + i}.55", "congestion_surcharge": "2.5",
    }
    row.update(over)
    return row


def write_csv(path: str, header: list[str], rows: list[dict], raw_lines: list[str] | None = None,
              gz: bool | None = None) -> str:
    """Write a headered CSV; ``raw_lines`` are appended verbatim after the rows."""
    lines = [",".join(header)]
    for r in rows:
        lines.append(",".join(_quote(r.get(c, "")) for c in header))
    lines += raw_lines or []
    data = ("\n".join(lines) + "\n").encode("utf-8")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    use_gz = path.endswith(".gz") if gz is None else gz
    if use_gz:
        with gzip.open(path, "wb") as fh:
            fh.write(data)
    else:
        with open(path, "wb") as fh:
            fh.write(data)
    return path


def _quote(v: str) -> str:
    if v is None:
        return ""
    if any(ch in v for ch in ',"\n'):
        return '"' + v.replace('"', '""') + '"'
    return v

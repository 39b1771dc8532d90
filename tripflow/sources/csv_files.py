"""Headered CSV files read with the loader's rules.

Spark's CSV reader binds a schema by position, knows one null token and
infers 32-bit integers.  The loader binds types by column *name*, knows the
reader's 19 missing-value tokens and infers 64-bit integers, so every file is
scanned as text under its own header's names and converted afterwards with
column expressions:

* :func:`read_csv_text` - text columns named by the header, plus a spare
  column that catches lines with more fields than the header;
* :func:`infer_column_types` - one aggregate pass choosing bigint, double,
  boolean or string per column;
* :func:`read_csv_typed` - declared types by name, the rest inferred,
  null tokens turned into NULL, an ``index`` in file order.

Gzip files cannot be split, so they are read whole by one task each and
parsed in multi-line mode (quoted newlines allowed); several files are read
in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import (
    boolean_value, normalize_nulls, strict_cast)
from tripflow.functions.trip_schema import TRIP_DECLARED_TYPES, TRIP_TIMESTAMP_COLUMNS
from tripflow.operators.row_index import (
    FILE_COL, apply_split_offsets, keep_positions, split_table, with_scan_position)
from tripflow.sources.storage import storage_of

EXTRA_COL = "_extra"

# Text the reader takes for a 64-bit integer when inferring a type.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# Text that may be a floating-point number (decimal, exponent or infinity).
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$|^\s*[+-]?(?i:inf|infinity)\s*$"

# Options that make Spark's CSV reader behave like the loader's: RFC 4180
# quoting ("" inside quotes), blanks kept, empty fields NULL.
CSV_READ_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _multi_line(paths: list[str], multi_line: bool | None) -> bool:
    if multi_line is not None:
        return multi_line
    return all(p.endswith(".gz") for p in paths)


def _reader(spark: SparkSession, multi_line: bool):
    return spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower())


def csv_header(spark: SparkSession, path: str, multi_line: bool | None = None) -> list[str]:
    """Column names from the header line of one file (reads only its first record).

    A UTF-8 byte-order mark before the first name is dropped.
    """
    ml = _multi_line([path], multi_line)
    names = list(_reader(spark, ml).option("inferSchema", "false").csv(path).columns)
    if names and names[0].startswith("\ufeff"):
        names[0] = names[0][1:]
    return names


# From this many files on, headers are read by one distributed job.
DISTRIBUTED_HEADER_MIN_FILES = 64


def _header_rows(batches):
    """mapInPandas body: the header fields of every path in the batch (JSON text)."""
    import csv
    import io
    import json

    import pandas as pd

    def first_record(path: str) -> list[str]:
        fs, rel = storage_of(path)
        buf = b""
        with fs.open_input_stream(rel) as stream:
            while True:
                chunk = stream.read(1 << 16)
                if not chunk:
                    break
                buf += chunk
                if b"\n" in chunk:
                    break
        text = buf.decode("utf-8", errors="replace")
        rows = csv.reader(io.StringIO(text, newline=""))
        names = next(rows, [])
        if names and names[0].startswith("\ufeff"):
            names[0] = names[0][1:]
        return names

    for pdf in batches:
        yield pd.DataFrame({"path": pdf["path"],
                            "header": [json.dumps(first_record(p)) for p in pdf["path"]]})


def read_headers(spark: SparkSession, paths: Sequence[str]) -> dict[str, tuple[str, ...]]:
    """Header fields of many files read by executors in one job (file systems pyarrow knows)."""
    import json

    n = max(1, min(len(paths), spark.sparkContext.defaultParallelism * 4))
    listing = spark.createDataFrame([(p,) for p in paths], "path string").repartition(n)
    rows = listing.mapInPandas(_header_rows, "path string, header string").collect()
    return {r.path: tuple(json.loads(r.header)) for r in rows}


def group_by_header(spark: SparkSession, paths: Sequence[str],
                    multi_line: bool | None = None,
                    threads: int = 8) -> list[tuple[tuple[str, ...], list[str]]]:
    """Group files that share the same header, keeping the given order.

    Few files: each header is read by a small Spark job that touches only the
    file's first record, several jobs at a time.  Many files: executors read
    all headers in one job, falling back to the per-file jobs for a storage
    system the executors cannot open directly.
    """
    headers = None
    if len(paths) >= DISTRIBUTED_HEADER_MIN_FILES:
        try:
            found = read_headers(spark, paths)
            headers = [found[p] for p in paths]
        except Exception:
            headers = None
    if headers is None:
        with ThreadPoolExecutor(max_workers=max(1, min(threads, len(paths)))) as pool:
            headers = list(pool.map(lambda p: tuple(csv_header(spark, p, multi_line)), paths))
    groups: dict[tuple[str, ...], list[str]] = {}
    for p, h in zip(paths, headers):
        groups.setdefault(h, []).append(p)
    return list(groups.items())


def read_csv_text(spark: SparkSession, paths: str | Sequence[str],
                  header: Sequence[str] | None = None,
                  multi_line: bool | None = None,
                  with_position: bool = False,
                  corrupt_col: str | None = None) -> DataFrame:
    """Scan files that share one header as text columns named by the header.

    A spare column ``_extra`` receives the first surplus field of a line that
    has more fields than the header.  With ``with_position`` the scan also
    carries the file, split and row id used to number rows in file order.
    """
    ps = _as_list(paths)
    ml = _multi_line(ps, multi_line)
    names = list(header) if header is not None else csv_header(spark, ps[0], ml)
    ddl = ", ".join(f"`{n}` string" for n in [*names, EXTRA_COL])
    if corrupt_col:
        ddl += f", `{corrupt_col}` string"
    reader = _reader(spark, ml).schema(ddl)
    if corrupt_col:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_col)
    df = reader.csv(ps)
    return with_scan_position(df) if with_position else df


def inference_aggregates(df: DataFrame, columns: Iterable[str]) -> list[Column]:
    """Aggregates that decide each column's inferred type (see infer_column_types)."""
    aggs = []
    for c in columns:
        v = F.col(c)
        aggs += [
            F.count(F.lit(1)).alias(f"{c}\u0001rows"),
            F.count(v).alias(f"{c}\u0001present"),
            F.count(F.when(v.rlike(INTEGER_TEXT), v.try_cast("bigint"))).alias(f"{c}\u0001int"),
            F.count(F.when(v.rlike(NUMBER_TEXT), v.try_cast("double"))).alias(f"{c}\u0001num"),
            F.count(boolean_value(v)).alias(f"{c}\u0001bool"),
        ]
    return aggs


def _decide(rows: int, present: int, n_int: int, n_num: int, n_bool: int) -> str:
    if present == rows and n_int == present and rows > 0:
        return "bigint"
    if n_num == present:
        return "double"
    if n_bool == present:
        return "boolean"
    return "string"


def _type_decision(c: str) -> Column:
    rows, present = F.col(f"{c}\u0001rows"), F.col(f"{c}\u0001present")
    n_int, n_num, n_bool = (F.col(f"{c}\u0001int"), F.col(f"{c}\u0001num"),
                            F.col(f"{c}\u0001bool"))
    return (F.when((present == rows) & (n_int == present) & (rows > 0), F.lit("bigint"))
            .when(n_num == present, F.lit("double"))
            .when(n_bool == present, F.lit("boolean"))
            .otherwise(F.lit("string")))


def infer_schema_report(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per column: ordinal, column_name, inferred_type, n_missing.

    Computed in one aggregate pass; the per-column rows are generated from the
    single aggregate row.
    """
    cols = list(df.columns if columns is None else columns)
    agg = df.agg(*inference_aggregates(df, cols))
    specs = F.array(*[
        F.struct(F.lit(i + 1).cast("bigint").alias("ordinal"), F.lit(c).alias("column_name"),
                 _type_decision(c).alias("inferred_type"),
                 (F.col(f"{c}\u0001rows") - F.col(f"{c}\u0001present")).alias("n_missing"))
        for i, c in enumerate(cols)])
    return agg.select(F.inline(specs))


def infer_column_types(df: DataFrame, columns: Iterable[str] | None = None) -> dict[str, tuple[str, int]]:
    """Infer the reader's type of each text column in one aggregate pass.

    ``df`` holds text with null tokens already turned into NULL.  A column is
    bigint when every value is a whole number and none is missing; double when
    every present value is a number (or all are missing); boolean when every
    present value is True or False; string otherwise.  Returns
    ``{column: (type, n_missing)}``.
    """
    cols = list(df.columns if columns is None else columns)
    if not cols:
        return {}
    row = df.agg(*inference_aggregates(df, cols)).first()
    out = {}
    for c in cols:
        rows, present, n_int, n_num, n_bool = (
            row[f"{c}\u0001{k}"] for k in ("rows", "present", "int", "num", "bool"))
        out[c] = (_decide(rows, present, n_int, n_num, n_bool), rows - present)
    return out


def read_csv_inferred(spark: SparkSession, path: str | Sequence[str],
                      multi_line: bool | None = None) -> DataFrame:
    """Read a headered CSV with types inferred from its values (no index)."""
    text = normalize_nulls(read_csv_text(spark, path, multi_line=multi_line))
    _raise_on_extra_fields = F.when(F.col(EXTRA_COL).isNotNull(), F.raise_error(
        F.lit("a line has more fields than the header")))
    names = [c for c in text.columns if c != EXTRA_COL]
    types = infer_column_types(text, names)
    return text.select(*[
        (strict_cast(F.coalesce(_raise_on_extra_fields.cast("string"), F.col(c)), c, types[c][0])
         if i == 0 else strict_cast(c, c, types[c][0])).alias(c)
        for i, c in enumerate(names)])


def _sum_counts(rows: list, cols: list[str]) -> dict[str, tuple[str, int]]:
    out = {}
    for c in cols:
        tot = [0, 0, 0, 0, 0]
        for row in rows:
            for i, k in enumerate(("rows", "present", "int", "num", "bool")):
                key = f"{c}\u0001{k}"
                if key in row:
                    tot[i] += row[key] or 0
        out[c] = (_decide(*tot), tot[0] - tot[1])
    return out


def read_csv_typed(spark: SparkSession, paths: str | Sequence[str],
                   declared_types: Mapping[str, str] = TRIP_DECLARED_TYPES,
                   timestamp_columns: Sequence[str] = TRIP_TIMESTAMP_COLUMNS,
                   index_col: str | None = "index",
                   file_name_col: str | None = None,
                   multi_line: bool | None = None,
                   extra_types: Mapping[str, str] | None = None,
                   spread: bool | None = None) -> DataFrame:
    """Read headered CSV files with types bound by column name.

    * Declared columns get their declared type whatever the header order; a
      declared type for an absent column is ignored; an absent timestamp
      column is an error.
    * Undeclared columns are inferred over all rows (skip that by naming
      their types in ``extra_types``).  The inference counts ride on the
      pass that counts rows per split for the index, so inference costs no
      extra scan when an index is built.
    * With an index, the files are read once: their text is kept as Parquet in
      the shared work folder, and index, inference and conversion use that
      copy.  Many tasks can convert the rows of one gzip file.
    * Null tokens become NULL in every column, text included.
    * ``index_col`` numbers each file's lines 0..n-1 in file order.
    * ``file_name_col`` adds the file's base name.
    * Files whose headers differ are read separately and unioned by name;
      a column a file lacks is NULL for its rows.
    * A value that does not convert, or a line with more fields than the
      header, fails the job when the rows are computed (write or collect).
    * ``spread`` redistributes the typed rows over the cluster after the
      (one-task-per-gzip-file) scan, so conversion and writing run in
      parallel; by default only when few large files are read
      (:func:`wants_spread`).
    """
    ps = _as_list(paths)
    if not ps:
        raise ValueError("no input files")
    ml = _multi_line(ps, multi_line)
    groups = group_by_header(spark, ps, ml)
    declared = dict(declared_types)
    extra = dict(extra_types or {})
    known = set(declared) | set(timestamp_columns) | set(extra)
    undeclared: list[str] = []
    for header, _ in groups:
        undeclared += [c for c in header if c not in known and c not in undeclared]
    need_position = index_col is not None or file_name_col is not None
    for header, files in groups:
        missing_ts = [c for c in timestamp_columns if c not in header]
        if missing_ts:
            raise ValueError(f"missing date columns {missing_ts} in {files[0]}")

    def prepare(group):
        header, files = group
        text = read_csv_text(spark, files, header=header, multi_line=ml, with_position=need_position)
        if index_col is not None:
            text = keep_positions(text)
        text = normalize_nulls(text, list(header))
        aggs = inference_aggregates(text, [c for c in undeclared if c in header])
        count = None
        if index_col is not None:
            splits = split_table(text, aggs)
            if aggs:
                count = splits.agg(*[F.sum(c).alias(c) for c in splits.columns
                                     if "\u0001" in c]).first().asDict()
            text = apply_split_offsets(text, splits, index_col)
        elif aggs:
            count = text.agg(*aggs).first().asDict()
        return (header, text), count

    # Groups are prepared concurrently: their passes are independent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, min(4, len(groups)))) as pool:
        prepared = list(pool.map(prepare, groups))
    texts = [t for t, _ in prepared]
    counts = [c for _, c in prepared if c is not None]
    inferred = {c: t for c, (t, _) in _sum_counts(counts, undeclared).items()}
    types = {**declared, **{c: "timestamp_ntz" for c in timestamp_columns}, **extra, **inferred}
    frames = []
    for header, text in texts:
        guard = F.when(F.col(EXTRA_COL).isNotNull(), F.raise_error(F.concat(
            F.lit("a line has more fields than the header: surplus '"),
            F.col(EXTRA_COL), F.lit("'"))))
        lead = []
        if index_col is not None:
            lead.append(F.coalesce(guard.cast("bigint"), F.col(index_col)).alias(index_col))
        if file_name_col is not None:
            lead.append(F.substring_index(FILE_COL, "/", -1).alias(file_name_col))
        body = [strict_cast(c, c, types[c]).alias(c) for c in header]
        if index_col is None:
            body[0] = strict_cast(F.coalesce(guard.cast("string"), F.col(header[0])),
                                  header[0], types[header[0]]).alias(header[0])
        frames.append(text.select(*lead, *body))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    if spread is None:
        spread = wants_spread(spark, ps)
    if spread:
        n = spark.sparkContext.defaultParallelism
        out = out.repartition(n, index_col) if index_col else out.repartition(n)
    return out


# Input size above which a scan of fewer files than cores is redistributed.
SPREAD_MIN_BYTES = 256 * 1024 * 1024


def wants_spread(spark: SparkSession, paths: Sequence[str]) -> bool:
    """True when few, large files would leave most cores idle after the scan.

    Gzip files are read by one task each; with fewer files than cores and
    enough bytes, converting and writing in parallel repays a shuffle.  File
    sizes come from a listing (no content is read).
    """
    if len(paths) >= spark.sparkContext.defaultParallelism:
        return False
    sizes = (spark.read.format("binaryFile").load(list(paths)).select("length")
             .agg(F.sum("length")).first()[0] or 0)
    return sizes >= SPREAD_MIN_BYTES

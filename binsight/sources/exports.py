"""Reader for municipal container exports: delimited text files that differ in
encoding, separator and column names."""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binsight.session import ship_by_value

SEPARATORS = (",", ";", "\t")
#: Output columns with the other names that exports give them, first choice first.
COLUMN_NAMES = {
    "gid": ("id", "container_id", "nro", "numero", "cod_contenedor"),
    "cod_circuito": ("circuito", "circuit", "cod_circ"),
    "turno_horario": ("turno", "horario", "frecuencia", "schedule"),
    "motivo": ("motivo_inactividad", "estado", "state"),
    "x": ("coord_x", "easting", "este", "utm_x", "xcoord"),
    "y": ("coord_y", "northing", "norte", "utm_y", "ycoord"),
}
REQUIRED = ("gid", "x", "y")


def decoded(body: bytes) -> tuple[str, str]:
    """The text of a file and its encoding."""
    try:
        return body.decode("utf-8-sig"), "utf-8"
    except UnicodeDecodeError:
        return body.decode("latin-1"), "latin-1"


def export_rows(text: str) -> tuple[list[list[str | None]], str | None]:
    """The records of an export in the order of COLUMN_NAMES, and its separator.

    There are none when the header has no separator or lacks a required column.
    """
    text = text.lstrip("\r\n")
    header = re.match(r"[^\r\n]*", text)[0]
    separator = next((s for s in SEPARATORS if s in header), None)
    if separator is None:
        return [], None
    csv.field_size_limit(sys.maxsize)
    records = csv.reader(io.StringIO(text, newline=""), delimiter=separator)
    names = [n.strip().lower() for n in next(records)]
    places = {c: next((names.index(n) for n in (c, *others) if n in names), None) for c, others in COLUMN_NAMES.items()}
    if any(places[c] is None for c in REQUIRED):
        return [], separator
    filled = (r for r in records if len(r) > 1 or "".join(r).strip())
    return [[r[at] or None if at is not None and at < len(r) else None for at in places.values()] for r in filled], separator


def read_exports(files: DataFrame) -> DataFrame:
    """One row per record of each file (file_id, body), numbered from 0, with
    the file's encoding and separator. A file without records has one row that
    has no row_no."""
    ship_by_value(sys.modules[__name__])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["file_id", "row_no", *COLUMN_NAMES, "encoding", "separator"]
        for batch in batches:
            for file_id, body in zip(batch["file_id"], batch["body"]):
                text, encoding = decoded(body or b"")
                rows, separator = export_rows(text)
                found = [(file_id, k, *row, encoding, separator) for k, row in enumerate(rows)]
                found = found or [(file_id, None, *[None] * len(COLUMN_NAMES), encoding, separator)]
                yield pd.DataFrame(found, columns=columns).astype({"row_no": "Int32"})

    fields = ", ".join(f"{c} string" for c in COLUMN_NAMES)
    return files.select("file_id", "body").mapInPandas(
        read, f"file_id bigint, row_no int, {fields}, encoding string, separator string")


def export_report(rows: DataFrame) -> DataFrame:
    """Encoding, separator and number of records of each file; 0 for those that gave none."""
    return rows.groupBy("file_id", "encoding", "separator").agg(F.count("row_no").alias("rows"))

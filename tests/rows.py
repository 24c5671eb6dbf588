"""Builders of raw sheet rows for tests; names and codes are made up."""

import datetime as dt

from ratingsforge.sources.sheets import DETAIL_SCHEMA

STAMP = dt.datetime(2024, 9, 1)


def row(schema, **values):
    """A sheet row with every column not given left blank."""
    return tuple(values.get(f.name) for f in schema.fields)


def num(x):
    return {"num": float(x), "txt": None}


def txt(x):
    return {"num": None, "txt": x}


def detail_row(src_row, file="results.xlsx", **kw):
    base = dict(SRC_FILE=file, SRC_ROW=src_row, SRC_MODIFIED_AT=STAMP, DIST_NUMBER="0000001", DIST_NAME="North",
                SCH_NUMBER="00000011", SCH_NAME="Hill School", EMH_TYPE="E", CHARTER_YN="N", ONLINE_YN="N",
                AEC_YN="N", SUBCATEGORY="All Students")
    base.update(kw)
    return row(DETAIL_SCHEMA, **base)

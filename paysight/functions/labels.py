"""Code <-> display-label dictionaries and amount formatting.

A dictionary is a plain ``{code: label}`` dict, usually read from a
``code_labels(facet, code, label)`` table. Decoding is a literal map lookup, so
it stays JVM-side; an unknown code passes through as its own text.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def label_dict(code_labels: DataFrame, facet: str) -> dict[str, str]:
    """The ``code -> label`` dictionary of one facet.

    The table holds display texts that people keep by hand; it is read on the driver.
    """
    rows = code_labels.filter(F.col("facet") == facet).select("code", "label").collect()
    out: dict[str, str] = {}
    for r in sorted(rows, key=lambda r: (r["code"], r["label"])):
        out.setdefault(r["code"], r["label"])
    return out


def invert(mapping: dict[str, str]) -> dict[str, str]:
    """``label -> code``; when two codes share a label the smallest code wins."""
    out: dict[str, str] = {}
    for code in sorted(mapping):
        out.setdefault(mapping[code], code)
    return out


def literal_map(mapping: dict[str, str]) -> Column:
    """``mapping`` as one constant, of any size."""
    return F.from_json(F.lit(json.dumps(mapping, sort_keys=True)), "map<string,string>")


def decode(col: Column | str, mapping: dict[str, str]) -> Column:
    """Label of a code; an unknown code is returned as its text.

    Non-string codes are compared by their decimal text (``50`` -> ``'50'``).
    """
    text = (F.col(col) if isinstance(col, str) else col).cast("string")
    if not mapping:
        return text
    return F.coalesce(F.try_element_at(literal_map(mapping), text), text)


def encode(col: Column | str, mapping: dict[str, str]) -> Column:
    """Code of a label (the inverse of :func:`decode`); unknown labels pass through."""
    return decode(col, invert(mapping))


def encode_values(values, mapping: dict[str, str]):
    """Driver-side form of :func:`encode` for a selection list given in labels."""
    if values is None:
        return None
    inverse = invert(mapping)
    return [inverse.get(v, v) for v in values]


def format_amount(col: Column | str) -> Column:
    """Whole-number display text with thousands separators: 1234.5 -> '1,235'.

    Rounds halves away from zero first, because ``format_number`` alone rounds
    half to even.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.format_number(F.round(c.cast("double"), 0), 0)

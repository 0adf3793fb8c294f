"""Plain-Python versions of the export-line rules, used as test oracles."""

from __future__ import annotations

import re

HEADER = ["age", "job", "marital", "education", "default", "balance", "housing", "loan", "contact",
          "day", "month", "duration", "campaign", "pdays", "previous", "poutcome", "y"]
NAMES = ["in_default" if h == "default" else h for h in HEADER]
INTS = {"age", "balance", "day", "duration", "campaign", "pdays", "previous"}


def clean(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def split(text: str) -> list[str | None]:
    fields, i, n = [], 0, len(text)
    while True:
        field = None
        if i < n and text[i] == '"':
            j = text.find('"', i + 1)
            if j != -1 and (j + 1 == n or text[j + 1] == ";"):
                field, i = text[i:j + 1], j + 1
        if field is None:
            j = text.find(";", i)
            j = n if j == -1 else j
            field, i = text[i:j], j
        if len(field) >= 2 and field[0] == '"' and field[-1] == '"':
            field = field[1:-1]
        fields.append(field if field != "" else None)
        if i >= n:
            return fields
        i += 1  # skip ';'
        if i == n:
            fields.append(None)
            return fields


def kind(line: str) -> str:
    text = clean(line)
    if text == "":
        return "blank"
    if split(text) == HEADER:
        return "header"
    return "data"


def reason(fields) -> str | None:
    if len(fields) != 17:
        return "field_count"
    for name, v in zip(NAMES, fields):
        if name in INTS and v is not None and not re.fullmatch(r"-?[0-9]+", v):
            return "bad_integer"
    return None


def typed(fields) -> list:
    out = []
    for name, v in zip(NAMES, fields):
        if name in INTS and v is not None:
            x = int(v)
            out.append(x if -(2 ** 31) <= x < 2 ** 31 else None)
        else:
            out.append(v)
    return out

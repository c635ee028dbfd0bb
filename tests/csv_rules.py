"""A line-by-line Python statement of the export-line rules, used to check the Spark parser."""

from __future__ import annotations

import re

COLUMNS = ["TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId", "CurrencyCode",
           "CountryCode", "ProviderId", "ProductId", "ProductCategory", "ChannelId", "Amount", "Value",
           "TransactionStartTime", "PricingStrategy", "FraudResult"]
HEADER = ",".join(COLUMNS)
INTS = {"CountryCode", "PricingStrategy", "FraudResult"}
DECS = {"Amount", "Value"}
INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def split(text: str) -> list[str]:
    """Fields: a quoted field must end at a comma or the line end, else the raw text is the field."""
    out, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    break
                buf.append(text[j])
                j += 1
            if closed and (j + 1 == n or text[j + 1] == ","):
                out.append("".join(buf))
                i = j + 1
            else:
                k = text.find(",", i)
                k = n if k < 0 else k
                raw = text[i:k]
                out.append(raw)
                i = k
        else:
            k = text.find(",", i)
            k = n if k < 0 else k
            out.append(text[i:k])
            i = k
        if i >= n:
            break
        i += 1  # skip the comma
        if i == n:
            out.append("")
            break
    return out


def classify(line_no: int, line: str):
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1 and text.startswith("﻿"):
        text = text[1:]
    if text == HEADER or text == "":
        return ("skipped", None, None)
    fields = [None if f in ("", "NA", "null", "NaN") else f for f in split(text)]
    if len(fields) != 16:
        return ("rejected", "field_count", None)
    row = dict(zip(COLUMNS, fields))
    for c in INTS:
        v = row[c]
        if v is not None and (not INT_RE.fullmatch(v) or not -2**31 <= int(v) < 2**31):
            return ("rejected", "bad_number", None)
    for c in DECS:
        v = row[c]
        if v is not None and not DEC_RE.fullmatch(v):
            return ("rejected", "bad_number", None)
    typed = {c: (int(v) if c in INTS and v is not None else float(v) if c in DECS and v is not None else v)
             for c, v in row.items()}
    return ("valid", None, typed)

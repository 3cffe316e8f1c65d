"""Independent reference for vote payload validation, used by several tests."""

from __future__ import annotations

import datetime as dt
import re

from jsonref import Number, read_object

WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + \
    "    　"
DATE_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?")
DECLARED = {"Date", "Number", "Vote", "DataflowTimestamp", "WindowStart"}


def expected(raw: bytes):
    """(reason, Date, Number, Vote) by the table rules, written independently."""
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None, None, None
    try:
        obj, repeated = read_object(text.strip(WHITE_SPACE))
    except (ValueError, IndexError):
        return "not_object", None, None, None
    if repeated:
        return "repeated_key", None, None, None
    if not {"Date", "Number", "Vote"} <= obj.keys():
        return "missing_field", None, None, None
    if any(obj[k] is None for k in ("Date", "Number", "Vote")):
        return "null_field", None, None, None
    d, n, v = obj["Date"], obj["Number"], obj["Vote"]
    date = None
    if isinstance(d, str) and DATE_RE.fullmatch(d):
        try:
            head, _, frac = d.replace("T", " ").partition(".")
            date = dt.datetime.strptime(head, "%Y-%m-%d %H:%M:%S")
            if frac:
                date = date.replace(microsecond=int((frac + "000000")[:6]))
        except ValueError:
            date = None
    num = None
    if isinstance(n, Number) and n.is_int:
        num = int(n.text)
    elif isinstance(n, str) and re.fullmatch(r"-?[0-9]+", n):
        num = int(n)
    if num is not None and not -2 ** 63 <= num < 2 ** 63:
        num = None
    vote = v if isinstance(v, str) else None
    if date is None or num is None or vote is None:
        return "bad_type", None, None, None
    if set(obj) - DECLARED:
        return "undeclared_field", None, None, None
    return None, date, num, vote


def parsed_object(raw: bytes):
    """The payload's object when it is valid UTF-8, one JSON object and has no repeated key."""
    try:
        obj, repeated = read_object(raw.decode("utf-8").strip(WHITE_SPACE))
    except (UnicodeDecodeError, ValueError, IndexError):
        return None
    return None if repeated else obj


def number_of(obj) -> int | None:
    n = obj.get("Number") if obj is not None else None
    val = None
    if isinstance(n, Number) and n.is_int:
        val = int(n.text)
    elif isinstance(n, str) and re.fullmatch(r"-?[0-9]+", n):
        val = int(n)
    return val if val is not None and -2 ** 63 <= val < 2 ** 63 else None


def date_of(obj) -> dt.datetime | None:
    d = obj.get("Date") if obj is not None else None
    if not (isinstance(d, str) and DATE_RE.fullmatch(d)):
        return None
    head, _, frac = d.replace("T", " ").partition(".")
    try:
        out = dt.datetime.strptime(head, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return out.replace(microsecond=int((frac + "000000")[:6])) if frac else out


def first_messages(rows):
    """First arrival per message id from rows of a topic table (dicts)."""
    first = {}
    for r in sorted(rows, key=lambda r: (r["received_at"], r["message_id"])):
        first.setdefault(r["message_id"], r)
    return first

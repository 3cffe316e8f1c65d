"""A small, independent JSON reader used as the reference in tests.

It reads one JSON value, also allowing single-quoted strings, and reports repeated
keys of the top-level object. Numbers keep their source text and kind.
"""

from __future__ import annotations

import re

_NUM = re.compile(r"-?(?:0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_WS = " \t\n\r"


class Number:
    def __init__(self, text: str):
        self.text = text
        self.is_int = re.fullmatch(r"-?(?:0|[1-9][0-9]*)", text) is not None


class Reader:
    def __init__(self, s: str):
        self.s, self.i, self.repeated = s, 0, False

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in _WS:
            self.i += 1

    def value(self, top: bool = False):
        self.ws()
        if self.i >= len(self.s):
            raise ValueError("end")
        c = self.s[self.i]
        if c == "{":
            return self.obj(top)
        if c == "[":
            return self.arr()
        if c in "\"'":
            return self.string()
        for lit, val in (("true", True), ("false", False), ("null", None)):
            if self.s.startswith(lit, self.i):
                self.i += len(lit)
                return val
        m = _NUM.match(self.s, self.i)
        if not m:
            raise ValueError("bad token")
        self.i = m.end()
        return Number(m.group(0))

    def obj(self, top):
        self.i += 1
        out, keys = {}, []
        self.ws()
        if self.s.startswith("}", self.i):
            self.i += 1
            return out
        while True:
            self.ws()
            if self.i >= len(self.s) or self.s[self.i] not in "\"'":
                raise ValueError("key")
            k = self.string()
            self.ws()
            if not self.s.startswith(":", self.i):
                raise ValueError("colon")
            self.i += 1
            v = self.value()
            if top and k in out:
                self.repeated = True
            out[k] = v
            keys.append(k)
            self.ws()
            if self.s.startswith(",", self.i):
                self.i += 1
                continue
            if self.s.startswith("}", self.i):
                self.i += 1
                return out
            raise ValueError("object")

    def arr(self):
        self.i += 1
        out = []
        self.ws()
        if self.s.startswith("]", self.i):
            self.i += 1
            return out
        while True:
            out.append(self.value())
            self.ws()
            if self.s.startswith(",", self.i):
                self.i += 1
                continue
            if self.s.startswith("]", self.i):
                self.i += 1
                return out
            raise ValueError("array")

    def string(self):
        q = self.s[self.i]
        self.i += 1
        buf = []
        esc = {'"': '"', "'": "'", "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n",
               "r": "\r", "t": "\t"}
        while True:
            if self.i >= len(self.s):
                raise ValueError("string")
            c = self.s[self.i]
            if c == q:
                self.i += 1
                return "".join(buf)
            if c == "\\":
                n = self.s[self.i + 1: self.i + 2]
                if n == "u":
                    buf.append(chr(int(self.s[self.i + 2: self.i + 6], 16)))
                    self.i += 6
                    continue
                if n not in esc:
                    raise ValueError("escape")
                buf.append(esc[n])
                self.i += 2
                continue
            if ord(c) < 0x20:
                raise ValueError("control")
            buf.append(c)
            self.i += 1


def read_object(text: str):
    """Return ``(object, repeated_key)``; raise ValueError unless ``text`` is one object."""
    r = Reader(text)
    r.ws()
    if not text[r.i:r.i + 1] == "{":
        raise ValueError("not an object")
    obj = r.value(top=True)
    r.ws()
    if r.i != len(text):
        raise ValueError("trailing text")
    return obj, r.repeated

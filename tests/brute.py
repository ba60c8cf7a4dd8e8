"""Plain-Python restatements of the jobs, used as brute-force oracles on small tables."""

from __future__ import annotations

import json
import re

import regex

from marquee.functions.porter import porter_stem
from marquee.functions.russian import russian_stem
from marquee.functions.stopwords import ENGLISH_STOP_WORDS, RUSSIAN_STOP_WORDS

FIELDS = ("id", "imdb_rating", "genre", "title", "description",
          "director", "actors_names", "writers_names", "actors", "writers")
DECIMAL = re.compile(r"\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*")
TOKEN = regex.compile(
    r"[\p{L}\p{M}\p{Nd}_]+(?:(?:(?<=\p{L})['’.:](?=\p{L})|(?<=\p{Nd})[.,;'’](?=\p{Nd}))[\p{L}\p{M}\p{Nd}_]+)*")


def is_document_line(value: str) -> bool:
    return '{"index"' not in value and not re.fullmatch(r"\s*", value)


def _objects(v):
    if isinstance(v, list):
        return [e for e in v if isinstance(e, dict)]
    return [v] if isinstance(v, dict) else []


def strict(value: str):
    """(status, unknown_fields, parsed object or None)."""
    try:
        obj = json.loads(value)
    except ValueError:
        return "malformed", None, None
    if not isinstance(obj, dict):
        return "malformed", None, None
    bad = {k for k in obj if k not in FIELDS}
    for f in ("actors", "writers"):
        for o in _objects(obj.get(f)):
            bad |= {f"{f}.{k}" for k in o if k not in ("id", "name")}
    if bad:
        return "unknown_field", sorted(bad), obj
    return "valid", None, obj


def _text(v):
    if v is None:
        return True, None
    if isinstance(v, (dict, list)):
        return False, None
    if isinstance(v, bool):
        return True, "true" if v else "false"
    if isinstance(v, str):
        return True, v
    return True, json.dumps(v)


def coerce(obj: dict):
    """(bad_fields, converted dict)."""
    bad, out = [], {}
    for f in ("id", "title", "description"):
        ok, out[f] = _text(obj.get(f))
        if not ok:
            bad.append(f)
    r = obj.get("imdb_rating")
    if r is None or (isinstance(r, (int, float)) and not isinstance(r, bool)):
        out["imdb_rating"] = None if r is None else float(r)
    elif isinstance(r, str) and DECIMAL.fullmatch(r):
        out["imdb_rating"] = float(r)
    else:
        bad.append("imdb_rating")
        out["imdb_rating"] = None
    for f in ("genre", "director", "actors_names", "writers_names"):
        v = obj.get(f)
        if isinstance(v, list):
            conv = [_text(e) for e in v]
            if all(ok for ok, _ in conv):
                out[f] = [t for _, t in conv]
            else:
                bad.append(f)
                out[f] = None
        elif isinstance(v, dict):
            bad.append(f)
            out[f] = None
        else:
            out[f] = None if v is None else [_text(v)[1]]
    for f in ("actors", "writers"):
        v = obj.get(f)
        items = v if isinstance(v, list) else ([v] if isinstance(v, dict) else None)
        if v is not None and items is None:
            bad.append(f)
            out[f] = None
            continue
        if items is None:
            out[f] = None
            continue
        conv, ok = [], True
        for e in items:
            if e is None:
                conv.append(None)
            elif isinstance(e, dict):
                a, i = _text(e.get("id"))
                b, n = _text(e.get("name"))
                ok = ok and a and b
                conv.append({"id": i, "name": n})
            else:
                ok = False
        if ok:
            out[f] = conv
        else:
            bad.append(f)
            out[f] = None
    return sorted(bad), out


def tokens(text: str) -> list[str]:
    out = []
    for t in TOKEN.findall(text):
        out.extend(t[i:i + 255] for i in range(0, len(t), 255))
    return out


def analyze(text: str) -> list[tuple[int, str]]:
    out = []
    for pos, tok in enumerate(tokens(text)):
        t = tok.lower()
        if t in ENGLISH_STOP_WORDS:
            continue
        t = re.sub(r"['’＇][sS]$", "", porter_stem(t))
        if t in RUSSIAN_STOP_WORDS:
            continue
        out.append((pos, russian_stem(t)))
    return out

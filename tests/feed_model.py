"""A plain-Python statement of the delivered-file rules, row by row.

It reads the small tables whole into memory and applies the rules one line
at a time, independently of the Spark expressions, so tests can compare the
two on small inputs.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

FIELDS = ("id", "auto", "gasoline_consumption", "price", "date", "person_name",
          "phone", "discount", "brand_origin")
INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def split_fields(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def value_of(raw: str) -> str | None:
    if len(raw) >= 2 and raw.startswith('"') and raw.endswith('"'):
        return raw[1:-1].replace('""', '"')
    return None if raw == "NULL" else raw


def as_int(v: str):
    if not INT_RE.fullmatch(v):
        return None
    n = int(v)
    return n if -(2**31) <= n < 2**31 else None


def as_decimal(v: str, precision: int):
    if not DEC_RE.fullmatch(v):
        return None
    try:
        d = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** (precision - 2) else None


def as_date(v: str):
    if not DATE_RE.fullmatch(v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


TYPED = (
    ("id", lambda v: as_int(v), "bad_id"),
    ("gasoline_consumption", lambda v: as_decimal(v, 5), "bad_consumption"),
    ("price", lambda v: as_decimal(v, 9), "bad_price"),
    ("date", as_date, "bad_date"),
    ("discount", lambda v: as_decimal(v, 5), "bad_discount"),
)


def parse(line: str) -> tuple[str | None, dict]:
    """(first failure reason or None, typed values by CSV field name)."""
    raw = split_fields(line)
    if len(raw) != len(FIELDS) or line.count('"') % 2:
        return "field_count", {}
    values = {name: value_of(r) for name, r in zip(FIELDS, raw)}
    reason = None
    for name, typer, why in TYPED:
        v = values[name]
        if v is None:
            continue
        typed = typer(v)
        if typed is None and reason is None:
            reason = why
        values[name] = typed
    return reason, values


def records(content: str) -> list[tuple[int, str]]:
    """(line on which it starts, text) of every record; line ends inside double quotes end none."""
    out, cur, quoted, line, start = [], [], False, 1, 1
    for ch in content:
        if ch == "\n" and not quoted:
            out.append((start, "".join(cur).removesuffix("\r")))
            cur, start = [], line + 1
        else:
            quoted ^= ch == '"'
            cur.append(ch)
        line += ch == "\n"
    return out + [(start, "".join(cur))] if cur else out


def versions(files: list[dict]) -> dict[str, list[tuple[int, list[tuple]]]]:
    """Per path, the valid files in order of arrival, each with its typed records."""
    out = defaultdict(list)
    for f in sorted(files, key=lambda f: (f["received_at"], f["file_id"])):
        parsed = [(no, *parse(text)) for no, text in records(f["content"])[1:]]
        if parsed and not any(reason for _, reason, _ in parsed):
            out[f["path"]].append((f["file_id"], [(no, *(v[n] for n in FIELDS)) for no, _, v in parsed]))
    return out


def version_changes(files: list[dict]) -> list[tuple]:
    out = []
    for path, chain in versions(files).items():
        for (before_id, before), (file_id, now) in zip(chain, chain[1:]):
            old, new = Counter(r[1:] for r in before), Counter(r[1:] for r in now)
            added, removed = (new - old).total(), (old - new).total()
            out.append((file_id, path, before_id, added, removed, added + removed > 0))
    return out


def quarantine(lines: list[dict]) -> list[tuple]:
    out = []
    for r in lines:
        if r["line_no"] > 1:
            reason, _ = parse(r["line"])
            if reason:
                out.append((r["file_id"], r["line_no"], r["line"], reason))
    return out


def file_checks(files: list[dict], lines: list[dict]) -> list[tuple]:
    data, bad = defaultdict(int), defaultdict(int)
    for r in lines:
        if r["line_no"] > 1:
            data[r["file_id"]] += 1
            if parse(r["line"])[0]:
                bad[r["file_id"]] += 1
    loaded_names = set()
    out = []
    for f in sorted(files, key=lambda f: (f["received_at"], f["file_id"])):
        n, b, declared = data[f["file_id"]], bad[f["file_id"]], f["declared_rows"]
        if n == 0:
            status = "empty"
        elif b > 0:
            status = "rejected"
        elif declared is not None and declared != n:
            status = "count_mismatch"
        elif f["file_name"] in loaded_names:
            status = "duplicate"
        else:
            status = "loaded"
            loaded_names.add(f["file_name"])
        out.append((f["file_id"], f["file_name"], n, b, declared, status))
    return out


def loaded(files: list[dict], lines: list[dict]) -> list[tuple]:
    ok = {c[0] for c in file_checks(files, lines) if c[5] == "loaded"}
    out = []
    for r in lines:
        if r["line_no"] > 1 and r["file_id"] in ok:
            _, v = parse(r["line"])
            out.append((r["file_id"], r["line_no"], v["id"], v["auto"], v["gasoline_consumption"],
                        v["price"], v["date"], v["person_name"], v["phone"], v["discount"],
                        v["brand_origin"]))
    return out


def late(files: list[dict], lines: list[dict], max_days: int = 30) -> list[tuple]:
    received = {
        f["file_id"]: f["received_at"].astimezone(dt.timezone.utc).date() for f in files
    }
    out = []
    for row in loaded(files, lines):
        order_date = row[6]
        if order_date is None:
            continue
        days = (received[row[0]] - order_date).days
        if days > max_days:
            out.append((row[0], row[1], order_date, received[row[0]], days))
    return out


def monthly(files: list[dict], lines: list[dict]) -> list[tuple]:
    groups = defaultdict(list)
    for row in loaded(files, lines):
        if row[6] is not None:
            groups[(row[6].year, row[6].month)].append(row[5])
    out = []
    for (year, month), prices in groups.items():
        known = [p for p in prices if p is not None]
        avg = None
        if known:
            avg = (sum(known) / len(known)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        out.append((year, month, len(prices), avg))
    return out


def dealer_summary(files: list[dict], lines: list[dict]) -> list[tuple]:
    dealer = {f["file_id"]: f["dealer_code"] for f in files}
    out = defaultdict(lambda: [0, Counter(), 0, 0])
    for file_id, _name, data, bad, _declared, status in file_checks(files, lines):
        d = out[dealer[file_id]]
        d[0] += 1
        d[1][status] += 1
        d[2] += data if status == "loaded" else 0
        d[3] += bad
    statuses = ("loaded", "duplicate", "rejected", "count_mismatch", "empty")
    return [(code, d[0], *[d[1][s] for s in statuses], d[2], d[3]) for code, d in out.items()]

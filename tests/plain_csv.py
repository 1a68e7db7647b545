"""Character-level reference parser for the feed's CSV dialect, used to check the Spark parser."""

from itertools import count

BOM = "\N{BYTE ORDER MARK}"


def _rows(text: str) -> list[list[str]] | None:
    rows, row, field, state = [], [], "", "start"
    for char in text + "\n":
        if state == "quoted":
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == '"' and state != "plain":
            state, field = "quoted", field + ('"' if state == "closed" else "")
        elif char in ",\r\n":
            if char == "," or row or state != "start":
                row.append(field)
            if char != "," and row:
                rows.append(row)
                row = []
            state, field = "start", ""
        elif state == "closed":
            return None
        else:
            state, field = "plain", field + char
    return None if state == "quoted" else rows


def parse(body: str) -> tuple[list[str], list[list[str]]] | None:
    """Return the column names and records of a CSV body, or ``None`` if empty or malformed."""
    rows = _rows(body.removeprefix(BOM))
    if not rows or max(map(len, rows)) > len(rows[0]):
        return None
    names = []
    for index, raw_name in enumerate(rows[0]):
        name = raw_name or f"Unnamed: {index}"
        if name in names:
            name = next(f"{name}.{n}" for n in count(1) if f"{name}.{n}" not in names)
        names.append(name)
    return names, rows[1:]

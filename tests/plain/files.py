"""Reference parsers for exports, dictionaries and HTML pages, using the standard library."""

import csv
import io
import json
import re
from decimal import Decimal
from html.parser import HTMLParser

CODE_FIELDS = ("id", "id_modalidade", "status")
CSV_ORDER = ("codigo", "modalidade", "situacao", "municipio", "localidade", "valor")


def load_json(text, expected_type):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text or "", parse_float=Decimal, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def parse_json_objects(layout, body):
    """Parse a JSON export into `(pos, object)` pairs."""
    if layout == "records":
        values = enumerate(load_json(body, list) or [])
    elif layout == "lines":
        values = enumerate(load_json(line, dict) for line in (body or "").split("\n"))
    else:
        columns = load_json(body, dict) or {}
        if not all(isinstance(column, dict) for column in columns.values()):
            return []
        row_labels = {label for column in columns.values() for label in column}
        values = (
            (int(label), {name: column.get(label) for name, column in columns.items()})
            for label in row_labels
            if re.fullmatch("0|[1-9][0-9]{0,17}", label)
        )
    return sorted((pos, value) for pos, value in values if isinstance(value, dict))


def records(layout, body):
    """Parse an export into `(pos, id, id_modalidade, status, cidade, bairro, preco)` rows."""
    if layout == "csv":
        return _parse_csv_records(body or "")
    if layout not in ("records", "lines", "columns"):
        return []
    return [
        (
            pos,
            *(parse_whole_number(record.get(name)) for name in CODE_FIELDS),
            *(_parse_name(record.get(name)) for name in ("cidade", "bairro")),
            (
                float(record["preco"])
                if type(record.get("preco")) in (int, Decimal)
                else None
            ),
        )
        for pos, record in parse_json_objects(layout, body)
    ]


def parse_whole_number(value):
    is_digits = isinstance(value, str) and re.fullmatch("[0-9]+", value)
    if is_digits or (type(value) in (int, Decimal) and value == int(value)):
        return int(value) if -(2**63) <= int(value) < 2**63 else None
    return None


def _parse_name(value):
    return str(value) if type(value) in (str, int) else None


def parse_csv_cells(body):
    """Parse a CSV export into `(pos, cells)` pairs, with cells keyed by column name."""
    lines = [
        line
        for line in csv.reader(io.StringIO(body, newline=""), delimiter=";")
        if line
    ]
    rows = enumerate(lines[1:])
    return [
        (pos, dict(zip(lines[0], line)))
        for pos, line in rows
        if len(line) == len(lines[0])
    ]


def extract_extra_fields(layout, body):
    """Return each record's populated fields outside the declared schema, keyed by `pos`."""
    if layout == "csv":
        column_mapping = {"texto": "descricao"}
        return {
            pos: {
                column_mapping.get(k, k): v
                for k, v in cells.items()
                if v and k not in CSV_ORDER
            }
            for pos, cells in parse_csv_cells(body or "")
        }
    schema_fields = (*CODE_FIELDS, "cidade", "bairro", "preco")
    return {
        pos: {
            k: v for k, v in record.items() if v is not None and k not in schema_fields
        }
        for pos, record in parse_json_objects(layout, body)
    }


def _parse_csv_records(body):
    rows = []
    for pos, cells in parse_csv_cells(body):
        *codes, city, neighbourhood, price = (cells.get(name, "") for name in CSV_ORDER)
        codes = [parse_whole_number(code.removesuffix(".0")) for code in codes]
        price = float(price) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", price) else None
        rows.append((pos, *codes, city or None, neighbourhood or None, price))
    return rows


class Element:
    def __init__(self, tag, classes=()):
        self.tag = tag
        self.classes = classes
        self.children = []

    def descendants(self):
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def text(self):
        parts = [] if self.tag in ("script", "style") else self.children
        return "".join(part if isinstance(part, str) else part.text() for part in parts)


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element(None)]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, (dict(attrs).get("class") or "").split())
        self.path[-1].children.append(element)
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        self.path[-1].children.append(data)


def page_items(html):
    builder = TreeBuilder()
    # Clamp numeric character references because HTMLParser cannot convert very long numbers.
    # All values above the Unicode range decode to the same replacement character.
    builder.feed(
        re.sub("(?<=&#)[0-9]+", lambda m: str(min(Decimal(m[0]), 0x110000)), html or "")
    )
    builder.close()
    return [
        next(
            (
                node.text().strip()
                for node in card.descendants()
                if node.tag == "strong"
            ),
            None,
        )
        for card in builder.path[0].descendants()
        if card.tag == "div" and "card-header" in card.classes
    ]

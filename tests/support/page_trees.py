"""Reference page parser: build the full element tree with Python's HTML parser and traverse it."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

from ontime.functions.text import WHITE_SPACE
from ontime.schemas import MOMENTS
from tests.support.awkward_pages import END_OF_LIST_MESSAGE


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    @property
    def classes(self):
        return (self.attributes.get("class") or "").split()

    @property
    def text(self):
        if self is MISSING_NODE:
            return None
        parts = [] if self.tag in ("script", "style") else self.children
        return "".join(part if isinstance(part, str) else part.text for part in parts)

    def all(self, tag=None, class_name=None, nested=True):
        matches = []
        for child in self.children:
            if isinstance(child, Node):
                is_match = tag in (None, child.tag) and class_name in (
                    None,
                    *child.classes,
                )
                matches += [child] * is_match + (
                    child.all(tag, class_name, nested) if nested or not is_match else []
                )
        return matches

    def first(self, tag, class_name=None):
        return nth(self.all(tag, class_name), 0)


MISSING_NODE = Node("missing")


def nth(nodes, index):
    return nodes[index] if index < len(nodes) else MISSING_NODE


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("page")]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in ("br", "img", "meta"):
            self.open.append(node)

    def handle_endtag(self, tag):
        if self.open[-1].tag == tag:
            self.open.pop()

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def stripped_text(node):
    return (node.text or "").strip(WHITE_SPACE)


def squeezed(node):
    return re.sub(f"[{WHITE_SPACE}]+", " ", stripped_text(node))


def clean_time_text(text):
    return (
        re.sub("[\n\t]", "", text.replace("\u00a0", " "))
        .split("(")[0]
        .strip(WHITE_SPACE)
    )


def parse_list_page(page):
    """Return the page with its ``status`` and parsed flight ``rows``."""
    root = parse_html(page["html"])
    tables = [
        table
        for table in root.all("table")
        if table.classes == ["prettyTable", "fullWidth"]
    ]
    is_end = any(italic.text == END_OF_LIST_MESSAGE for italic in root.all("i"))
    status = (
        "failed"
        if page["html"] is None
        else "end" if is_end else "ok" if tables else "no_table"
    )
    rows = tables[0].all("tr", nested=False)[2:] if status == "ok" else []
    parsed_rows = [
        {**page, "position": position, **parse_list_row(row)}
        for position, row in enumerate(rows)
    ]
    return {**page, "status": status, "flight_rows": len(rows), "rows": parsed_rows}


def parse_list_row(row):
    cells = row.all("td", nested=False)
    anchor = nth(cells, 0).first("span").first("a")
    href = anchor.attributes.get("href")
    record = {
        "flight_no": anchor.text or None,
        "flight_type": nth(cells, 1).first("span").first("a").text or None,
        "href": href,
        "link": f"https://tracker.example{href}" if href else None,
        "reject_reason": None if href else "no_link",
    }
    for prefix, cell in [("departure", nth(cells, 2)), ("arrival", nth(cells, 3))]:
        labels = [
            span for span in cell.all("span") if span.attributes.get("dir") == "ltr"
        ]
        codes = [
            code.strip(WHITE_SPACE) or None
            for code in re.sub("[()]", "", nth(labels, 1).text or "").split("/")
        ]
        if len(codes) > 2:
            codes, record["reject_reason"] = [None], record[
                "reject_reason"
            ] or "bad_code"
        record[f"{prefix}_airport"], record[f"{prefix}_codes"] = (
            nth(labels, 0).text or None,
            nth(labels, 1).text,
        )
        record[f"{prefix}_airport_code_1"], record[f"{prefix}_airport_code_2"] = (
            codes[0],
            codes[-1],
        )
    return record


def parse_detail_page(page):
    """Return the page with its element tree (``root``), its ``status`` and all parsed fields."""
    root = parse_html(page["html"])
    record = {**page, "root": root, **_parse_summary(root), **_parse_times(root)}
    status_conditions = {
        "failed": page["html"] is None,
        "not_loaded": root.first("span", "flightPageSummaryDepartureDay")
        is MISSING_NODE,
        "no_ident": root.first("div", "flightPageIdent").first("h1") is MISSING_NODE,
        "bad_time": record["bad_time"],
        "unfinished": record["landing_time_actual"] is None,
    }
    return {
        **record,
        "status": next(
            (status for status, applies in status_conditions.items() if applies), "ok"
        ),
    }


def _parse_summary(root):
    data_rows = root.all("div", "flightPageDataRow")
    distance_row = nth(
        [
            row
            for row in data_rows[::-1]
            if row.first("div", "flightPageDataLabel").text == "距離"
        ],
        0,
    )
    origin, destination = (
        root.first("div", f"flightPageSummary{suffix}")
        for suffix in ["Origin", "Destination"]
    )
    summary = {
        "flight_no": stripped_text(root.first("div", "flightPageIdent").first("h1")),
        "flight_type": stripped_text(
            nth(data_rows, 0).first("div", "flightPageData")
        ).replace("\u00a0", " "),
        "flight_company": stripped_text(
            nth(data_rows, 2).first("div", "flightPageData")
        ).split("\n")[0],
        "fly_distance": re.sub(
            "[,\n\t]", "", stripped_text(distance_row.first("span"))
        ),
        "departure_airport_code": stripped_text(
            origin.first("span", "displayFlexElementContainer")
        ),
        "departure_city": stripped_text(origin.first("span", "flightPageSummaryCity")),
        "arrival_airport_code": stripped_text(
            destination.first("span", "displayFlexElementContainer")
        ),
        "arrival_city": stripped_text(destination.first("span", "destinationCity")),
        "departure_date": root.first("span", "flightPageSummaryDepartureDay").text,
        "arrival_date": root.first("span", "flightPageSummaryArrivalDay").text,
        "distance_value": distance_row.first("div", "flightPageData"),
    }
    return {name: value or None for name, value in summary.items()}


def _parse_times(root):
    has_gate = any(
        re.search("閘口|停机位|Gate|gate", div.text) for div in root.all("div")
    )
    blocks = dict(
        zip(
            MOMENTS if has_gate else MOMENTS[1:3],
            root.all("div", "flightPageDataTimesChild"),
        )
    )
    times = {"has_gate": has_gate, "bad_time": False}
    zones = {}
    for event in MOMENTS:
        block = blocks.get(event, MISSING_NODE)
        actual = block.first("div", "flightPageDataActualTimeText")
        scheduled = nth(
            [span for span in block.all("span") if span not in actual.all("span")], 0
        )
        for kind, node in [("estimate", scheduled), ("actual", actual)]:
            tokens = clean_time_text(node.text or "").split(" ")
            times["bad_time"] |= tokens != [""] and len(tokens) != 2
            times[f"{event}_{kind}"], zones[event] = (
                tokens if len(tokens) == 2 else (None, None)
            )
    return {
        **times,
        "departure_timezone": zones["departure_time"],
        "arrive_timezone": zones["landing_time"],
    }

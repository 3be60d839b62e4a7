"""Synthetic, properly nested HTML pages covering syntax variants and decoy markup that parsers should ignore."""

from random import Random

END_OF_LIST_MESSAGE = "Sorry. No matching flights found; try again later."
TEXTS = [
    "Plain",
    "\n\t padded&nbsp;\u3000",
    "Int&#x27;l &amp;amp; &#39;x&#39; &lt;td&gt;",
    "<b>bo</b>ld &eacute;&apos;&lpar;&#128512;",
    "a < b & c > d &zzz; &nbsp x",
    "first \n second,\tthird",
    "",
]
CODES = ["(HUB / XHUB)"] * 6 + [
    "( LONE\u00a0)",
    "(A / B / C)",
    "(A &sol; )",
    "()",
    "(<a>A/B</a>)",
]
IRRELEVANT_ATTRIBUTES = [
    "",
    "",
    "hidden",
    "data-class='flightPageData'",
    'title="a>b class=flightPageData dir=ltr"',
]
DECOYS = [
    "<!-- <div class='flightPageIdent'><h1>gate</h1></div> </td></span> - -->",
    "<script>if (a<b) navigate('</div><tr><td>gate</td></tr>');</script>",
    "<STYLE type=text/css>.gate > i {}</STYLE >",
    "<br/>",
    "<img alt='</div><span>' title=\"<i>gate</i>\" src=a/b.png>",
    "<abbr></abbr><divider></divider>",
]


def make_element(rng: Random, tag: str, inner_html: str, **attributes: str) -> str:
    parts = [rng.choice(IRRELEVANT_ATTRIBUTES)]
    for name, value in attributes.items():
        quote = rng.choice(['"', '"', "'", "" if value.isalnum() else '"'])
        parts.append(
            f"{rng.choice([name, name.lower()])}{rng.choice(['=', '=', ' = '])}{quote}{value}{quote}"
        )
    tag = rng.choice([tag, tag, tag.upper()])
    attributes_html = "".join(
        rng.choice([" ", "\n  "]) + part
        for part in rng.sample(parts, len(parts))
        if part
    )
    decoy = rng.choice(DECOYS) if rng.random() < 0.1 else ""
    return f"<{tag}{attributes_html}>{decoy}{inner_html}</{tag}{rng.choice(['', '', ' '])}>"


def _randomly_omit(rng: Random, html: str) -> str:
    return html if rng.random() < 0.95 else ""


def make_list_page(rng: Random) -> str | None:
    def make_tag(name, inner_html, **attributes):
        return _randomly_omit(rng, make_element(rng, name, inner_html, **attributes))

    def make_airport():
        codes = rng.choice(CODES)
        name = rng.choice(TEXTS)
        codes = make_tag("span", codes, CLASS="hint", DIR="ltr")
        labels = rng.choice(
            [make_tag("span", name, DIR="ltr") + codes] * 5
            + [make_tag("span", name + codes, DIR="ltr")]
        )
        return make_tag("span", make_tag("span", "no", DIR="rtl") + labels)

    def make_row():
        valid_href = {"HREF": f"/f/{rng.randrange(25)}?a=1&amp;b=2"}
        href = rng.choice([valid_href] * 8 + [{"HREF": "x"}, {"HREF": ""}, {}])
        inner_table = (
            make_element(rng, "table", "<tr><td>nested</td></tr>")
            if rng.random() < 0.1
            else ""
        )
        flight_no = make_tag(
            "span",
            make_tag("a", rng.choice(TEXTS), **href)
            + make_tag("a", "leg", HREF="/leg"),
        )
        aircraft = make_tag(
            "span", make_tag("span", "") + make_tag("a", rng.choice(TEXTS))
        )
        cells = [flight_no + inner_table, aircraft, make_airport(), make_airport()]
        return make_element(rng, "tr", "".join(make_tag("td", cell) for cell in cells))

    rows = "<tr><th>Carrier</th></tr><tr></tr>" + "".join(
        make_row() for _ in range(rng.randrange(8))
    )
    classes = rng.choice(
        ["prettyTable fullWidth"] * 8
        + [" prettyTable\n fullWidth ", "prettytable fullwidth"]
    )
    messages = [
        f"<p>{END_OF_LIST_MESSAGE}</p>",
        f"<i> {END_OF_LIST_MESSAGE}</i>",
        f"<i>{END_OF_LIST_MESSAGE.lower()}</i>",
    ] * 3
    messages += [
        make_tag("i", END_OF_LIST_MESSAGE),
        f"<i>see <i><b>Sorry&#46;</b>{END_OF_LIST_MESSAGE[6:]}</i></i>",
    ]
    tables = make_tag("table", rows, CLASS="prettyTable") + make_tag(
        "table", _randomly_omit(rng, rows), ID="fleet", CLASS=classes
    )
    return (
        _randomly_omit(
            rng,
            f"<!DOCTYPE html><html><body>{tables}{rng.choice(messages)}</body></html>",
        )
        or None
    )


def make_detail_page(rng: Random) -> str | None:
    def make_tag(name, class_name, inner_html):
        classes = rng.choice(
            ["{}", "{}", "{} wide", "x{0} {0}Like\t{0}", "{0} {0}"]
        ).format(class_name)
        return _randomly_omit(rng, make_element(rng, name, inner_html, CLASS=classes))

    def make_text():
        return rng.choice(TEXTS)

    def make_time():
        hh_mm = f"{rng.choice([23, 0]):02}:{rng.randrange(60):02}"
        valid_times = [
            f"\n\t\t{hh_mm}&nbsp;CST\n\t",
            f"{hh_mm} +07 (+1)",
            f"<b>{hh_mm}</b> JST(x)",
        ] * 15
        return rng.choice(
            [*valid_times, "", " (none)", "--:-- CST", hh_mm, f"{hh_mm}  CST"]
        )

    def make_time_block(heading):
        actual_time = rng.choice(["{}", "<div><span>{}</span></div>"]).format(
            make_time()
        )
        parts = [
            make_tag("div", "flightPageDataActualTimeText", actual_time),
            f"<div>planned <span>{make_time()}</span></div>",
        ]
        return make_tag(
            "div",
            "flightPageDataTimesChild",
            f"<div>{heading}</div>" + "".join(rng.sample(parts, 2)),
        )

    def make_data_row():
        label = rng.choice(
            ["距離", "距離", " 距離", "機型", "two \n words", "two&nbsp;words", ""]
        )
        value = rng.choice(
            [
                make_text(),
                f"<div>real: <span>\n\t1,2{rng.randrange(99)} 公里\n</span></div> {make_text()}",
            ]
        )
        inner_html = make_tag("div", "flightPageDataLabel", label) + make_tag(
            "div", "flightPageData", value
        )
        return make_tag("div", "flightPageDataRow", inner_html)

    def make_airport_summary(class_name, city_class):
        return make_tag(
            "div",
            class_name,
            make_tag("span", "displayFlexElementContainer", make_text())
            + make_tag("span", city_class, make_text()),
        )

    headings = rng.choice(
        [
            ["起飛", "降落"],
            ["GATE", "up", "down"],
            ["閘口"] * 4,
            ["g<b>&#97;</b>te"] * 5,
        ]
    )
    parts = [
        "<p>gate</p><span class='flightPageIdent'><h1>decoy</h1></span><div class='FLIGHTPAGEIDENT'></div>",
        make_tag(
            "div",
            "flightPageIdent",
            "<div></div>" + _randomly_omit(rng, make_element(rng, "h1", make_text())),
        ),
        make_airport_summary("flightPageSummaryOrigin", "flightPageSummaryCity"),
        make_airport_summary("flightPageSummaryDestination", "destinationCity"),
        make_tag("span", "flightPageSummaryDepartureDay", make_text()),
        make_tag("span", "flightPageSummaryArrivalDay", make_text()),
        *(make_time_block(heading) for heading in headings),
        *(make_data_row() for _ in range(rng.randrange(6))),
    ]
    depth = rng.choice([0, 0, 30])
    return (
        _randomly_omit(
            rng, parts[0] + "<div>" * depth + "\n".join(parts[1:]) + "</div>" * depth
        )
        or None
    )

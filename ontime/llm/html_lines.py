"""Extract a web page's visible text as one line per block, classified by its markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Zones assigned from the markup: unclassified, article content, boilerplate and hidden.
UNDECLARED, ARTICLE, FURNITURE, _HIDDEN = range(4)

# Inline elements, void elements, elements with no visible text, and boilerplate containers.
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
# ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<!\S)(?!(?:has|no|with|tag|category)[-_])(?:\S*[-_])?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|nav|navbar|navigation|newsletter"
    r"|notice|promo|related|share|sidebar|social|sponsor\w*)(?![a-z])",
    re.IGNORECASE,
)
# Elements whose end tag may be omitted before another element of the same type.
_IMPLICITLY_CLOSED_TAGS = set("dd dt li option td th tr".split())
# Eight digits already exceed the Unicode range, and Python rejects integer strings with thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    text: str
    zone: int


def extract_page_lines(html: str) -> list[Line]:
    """Return non-empty blocks in page order, with entities decoded and whitespace collapsed. ``br`` ends a line."""
    parser = _LineParser()
    parser.feed(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", html))
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    """HTML parser that tolerates unclosed and unmatched tags and uses an explicit stack to handle any nesting depth."""

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self._open = [("", UNDECLARED)]
        self._open_tags = Counter()
        self._parts: dict[int, list[str]] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and self._open[-1][1] != _HIDDEN
        ):
            self._end_line()
            if tag not in _VOID_TAGS:
                self.handle_endtag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1][0] == tag:
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            self._open.append((tag, self._zone_of(tag, dict(attrs))))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag, zone = self._open.pop()
            self._open_tags[closed_tag] -= 1
            if closed_tag not in _INLINE_TAGS and zone != _HIDDEN:
                self._end_line()

    def handle_data(self, data: str) -> None:
        if (zone := self._open[-1][1]) != _HIDDEN:
            self._parts.setdefault(zone, []).append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do. The base implementation may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Discard any trailing unterminated tag or comment, which the base class parses in quadratic time, and flush."""
        if re.match("<[A-Za-z!/?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()

    def _end_line(self) -> None:
        for zone, parts in self._parts.items():
            if text := " ".join("".join(parts).split()):
                self.lines.append(Line(text, zone))
        self._parts.clear()

    def _zone_of(self, tag: str, attrs: dict[str, str | None]) -> int:
        parent_zone = self._open[-1][1]
        if parent_zone == _HIDDEN or tag in _HIDDEN_TAGS or "hidden" in attrs:
            return _HIDDEN
        if tag in ("html", "body", "main") or attrs.get("role") == "main":
            return UNDECLARED
        class_and_id = f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
        if (
            tag in _BOILERPLATE_TAGS
            or attrs.get("role") in _BOILERPLATE_ROLES
            or _BOILERPLATE_NAME_PATTERN.search(class_and_id)
        ):
            return FURNITURE
        if parent_zone == UNDECLARED and (
            tag == "article" or attrs.get("itemprop") == "articleBody"
        ):
            return ARTICLE
        return (
            FURNITURE
            if tag == "header"
            and parent_zone == UNDECLARED
            and not self._open_tags["main"]
            else parent_zone
        )

"""Extraction of HTML elements, attributes and text with Spark regular expressions.

Call ``normalize_html`` once per page; the other functions take its result or the inner HTML of an element
within it. They accept any quoting style, attribute order and tag case. The patterns use the unrolled form
``plain* (special plain*)*`` and never backtrack, so Java matches them in tight loops without growing the stack,
even on long or malformed pages. Regular expressions cannot track nesting, so ``normalize_html`` adds the same
depth marker to a start tag and its end tag, which reduces matching at any depth to a simple search.
"""

from collections.abc import Collection
from dataclasses import dataclass
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    get,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    str_to_map,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    unhex,
    when,
)

from ontime.functions.text import NO_BREAK_SPACE

# ``normalize_html`` adds depth markers to these tags, as in ``<div#2>``. Rows and cells can only nest through
# a table, so all three share one depth counter.
COUNTED_TAGS = [["div"], ["span"], ["i"], ["table", "tr", "td"]]
# Elements that HTML does not allow to nest within themselves.
_FLAT_TAGS = ["a", "h1"]
_DEPTH_PATTERN = "#-?[0-9]++"

# Tag components. Quotes are only significant after "=", and a quoted value may contain ">".
_QUOTED_PATTERN = r"""(?>"[^"]*"|'[^']*')"""
_REST_OF_TAG_PATTERN = rf"(?>[^>=]*(?:=\s*{_QUOTED_PATTERN}?[^>=]*)*+>?)"
_ATTRIBUTE_PATTERN = rf"(?>[^\s/>=]+(?:\s*=\s*(?:{_QUOTED_PATTERN}|[^\s>]*))?[\s/]*)"
_VALUE_PATTERN = r"""["']?+((?<=")[^"]*|(?<=')[^']*|[^\s>]*)"""
_TAG_PATTERN = rf"<(?:/?[a-zA-Z]{_REST_OF_TAG_PATTERN}|[!?][^>]*>?)"

# Constructs whose content could be mistaken for tags.
_COMMENT_PATTERN = r"!--[^-]*(?:-(?!->)[^-]*)*+(?:-->)?"
_SCRIPT_OR_STYLE_PATTERN = (
    r"(?<code>script|style)[\s/>][^<]*(?:<(?!/\k<code>[\s/>])[^<]*)*+[^>]*>?"
)
_HIDDEN_CONTENT_PATTERN = f"(?i)<(?:{_COMMENT_PATTERN}|{_SCRIPT_OR_STYLE_PATTERN})"
_MARKUP_START_PATTERN = r"""\s*(?>"[^"<]*|'[^'<]*)<"""
# Matches a quoted attribute value containing "<", plus the text since the tag's start or the previous such value.
_VALUE_WITH_MARKUP_PATTERN = rf"""(?<kept>(?:<[a-z]|\G(?<=["']))(?:[^<>=]+|=(?!{_MARKUP_START_PATTERN})\s*{_QUOTED_PATTERN}?)*+)=\s*{_QUOTED_PATTERN}"""

# Tokenizes text into candidate entities and plain text. "&copy=" is a query parameter and is not decoded.
_TEXT_OR_ENTITY_PATTERN = "[^&]+|&#?[a-zA-Z0-9]*[;=]?"
# Entities left encoded in normalized HTML: the required escapes, and those found on nearly every page.
_ESCAPES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#x27;": "'"}
_PRESERVED_ENTITIES = _ESCAPES | {"&nbsp;": NO_BREAK_SPACE, "&copy;": "©"}
# HTML interprets numeric character references 128 to 159 as Windows-1252.
_WINDOWS_1252_CHARACTERS = "".join(
    unescape(f"&#{code_point};") for code_point in range(0x80, 0xA0)
)


def _build_until_pattern(character: str, followed_by: str) -> str:
    """Build a pattern matching up to the first ``character`` that precedes ``followed_by``, or to the end of input."""
    return f"(?>[^{character}]*(?:{character}(?!{followed_by})[^{character}]*)*+)"


def _contains_pattern(text: Column | str, character: str, followed_by: str) -> Column:
    return regexp_like(
        text, lit(rf"\A{_build_until_pattern(character, followed_by)}{character}")
    )


def _build_attribute_prefix_pattern(attribute: str) -> str:
    """Build a pattern matching from the end of a tag name to the start of the attribute's value."""
    return rf"[\s/]++(?:(?!{attribute}\s*=){_ATTRIBUTE_PATTERN})*+{attribute}\s*=\s*+"


@dataclass(frozen=True)
class Selector:
    """Selects elements by tag name and, optionally, an attribute. Names and values must be plain words."""

    tag: str
    after_name: str = r"[\s/>]"

    def __post_init__(self) -> None:
        if not any(self.tag in tags for tags in [*COUNTED_TAGS, _FLAT_TAGS]):
            raise ValueError(f"add {self.tag!r} to COUNTED_TAGS before selecting it")

    def of_class(self, name: str) -> "Selector":
        """Select elements whose class list contains the exact class ``name``."""
        quoted_patterns = [
            rf"{quote}(?:(?!{name}[\s{quote}])(?>[^{quote}\s]*)\s)*+{name}[\s{quote}]"
            for quote in "\"'"
        ]
        return self._where("class", [*quoted_patterns, rf"{name}[\s>]"])

    def having(self, attribute: str, value: str) -> "Selector":
        """Select elements whose attribute consists of exactly the words in ``value``, in order."""
        words_pattern = r"\s+".join(value.split())
        quoted_patterns = [rf"{quote}\s*{words_pattern}\s*{quote}" for quote in "\"'"]
        return self._where(
            attribute,
            quoted_patterns if " " in value else [*quoted_patterns, rf"{value}[\s>]"],
        )

    def first(self, html: Column | str) -> Column:
        """Return the inner HTML of the first match, or null if there is none."""
        return get(
            _extract_all(html, f"{self._to_first}{self._start_tag}({self._inside})", 2),
            0,
        )

    def outermost(self, html: Column | str) -> Column:
        """Return the inner HTML of each match not nested in another match, such as the rows of one table."""
        return _extract_all(html, f"{self._start_tag}({self._inside})", 2)

    def every(self, html: Column | str) -> Column:
        """Return the inner HTML of all matches, including nested ones, in document order."""
        return _extract_all(html, f"{self._start_tag}(?=({self._inside}))", 2)

    def attribute(self, html: Column | str, name: str) -> Column:
        """Return an attribute of the first match, still encoded; null if the element or attribute is missing."""
        return get(
            _extract_all(
                html,
                f"{self._to_first}<{self._name}{_build_attribute_prefix_pattern(name)}{_VALUE_PATTERN}",
            ),
            0,
        )

    def cut_first(self, html: Column | str) -> Column:
        """Return the HTML with the content of the first match removed."""
        return regexp_replace(
            html, f"(?i)({self._to_first}{self._start_tag}){self._inside}", "$1"
        )

    def _where(self, attribute: str, value_patterns: list[str]) -> "Selector":
        return Selector(
            self.tag,
            f"{_build_attribute_prefix_pattern(attribute)}(?-i:{'|'.join(value_patterns)})",
        )

    @property
    def _name(self) -> str:
        return f"{self.tag}(?:{_DEPTH_PATTERN}|)"

    @property
    def _to_first(self) -> str:
        return rf"\A{_build_until_pattern('<', self._name + self.after_name)}"

    @property
    def _start_tag(self) -> str:
        return f"<{self.tag}(?<depth>{_DEPTH_PATTERN}|)(?={self.after_name}){_REST_OF_TAG_PATTERN}"

    @property
    def _inside(self) -> str:
        """Pattern matching everything up to the end tag at the same depth as the start tag."""
        return _build_until_pattern("<", rf"/{self.tag}\k<depth>[\s>]")


def normalize_html(html: Column | str, selectors: Collection[Selector] = ()) -> Column:
    """Strip content that could be mistaken for tags, decode most entities and add depth markers.

    Each tag group costs one pass over the page. If ``selectors`` is given, only their tag groups are marked and
    can be selected.
    """
    tag_groups = [
        tags
        for tags in COUNTED_TAGS
        if not selectors or any(selector.tag in tags for selector in selectors)
    ]
    cleaned = get(transform(array(_strip_hidden_content(html)), _normalize_entities), 0)
    return aggregate(
        lit([_build_next_tag_pattern(*tags) for tags in tag_groups]),
        cleaned,
        _add_depth_markers,
    )


def strip_depth_markers(html: Column | str) -> Column:
    """Remove depth markers from a normalized fragment, restoring standard HTML."""
    return regexp_replace(html, rf"(</?\w++){_DEPTH_PATTERN}", "$1")


def extract_class_attributes(html: Column | str) -> Column:
    """Return the value of every element's class attribute."""
    return _extract_all(
        html,
        rf"<(?>[a-z][^\s/>]*){_build_attribute_prefix_pattern('class')}{_VALUE_PATTERN}",
    )


def extract_texts(fragments: Column | str) -> Column:
    """Strip tags and decode entities in an array of HTML fragments, preserving nulls."""
    stripped = transform(
        fragments, lambda fragment: regexp_replace(fragment, _TAG_PATTERN, "")
    )
    return transform(stripped, _decode_entities)


def extract_text(fragment: Column | str) -> Column:
    return get(extract_texts(array(fragment)), 0)


def _extract_all(html: Column | str, pattern: str, group: int = 1) -> Column:
    return regexp_extract_all(html, lit(f"(?i){pattern}"), group)


def _build_next_tag_pattern(tag: str, *child_tags: str) -> str:
    """Build a pattern matching through the name of the group's next start or end tag, or to the end of the page.

    An element with no nested element of the same tag leaves the depth unchanged, so it is skipped and not marked.
    """
    group_pattern = f"/?(?:{'|'.join([tag, *child_tags])})"
    leaf_pattern = rf"{tag}[\s>]" + _build_until_pattern("<", rf"/?{tag}[\s>]") + "</"
    return rf"(?i)(?!\z)[^<]*(?:<(?:(?!{group_pattern}[\s>])|{leaf_pattern})[^<]*)*+(?:<{group_pattern})?"


def _add_depth_markers(html: Column, to_next_tag: Column) -> Column:
    """Append the nesting depth to the tag names of one tag group.

    If start tag ``n`` is at index ``idx`` among all tags, then ``n`` elements have opened and ``idx - n`` have
    closed before it; end tags are analogous. This avoids a loop that carries the growing page in an accumulator.
    """

    def mark_segments(segments: Column) -> Column:
        def is_end_tag(idx: Column) -> Column:
            return substring_index(segments[idx], "<", -1).startswith("/")

        def mark_tag(idx: Column, depth: Column) -> Column:
            return struct(
                idx.alias("at"), concat(segments[idx], lit("#"), depth).alias("piece")
            )

        tag_indices = sequence(lit(0), size(segments) - 2)
        start_tags = transform(
            F.filter(tag_indices, lambda idx: ~is_end_tag(idx)),
            lambda idx, n: mark_tag(idx, n - (idx - n)),
        )
        end_tags = transform(
            F.filter(tag_indices, is_end_tag),
            lambda idx, n: mark_tag(idx, (idx - n) - n - 1),
        )
        marked_html = concat_ws(
            "",
            sort_array(concat(start_tags, end_tags))["piece"],
            element_at(segments, -1),
        )
        return when(size(segments) > 1, marked_html).otherwise(html)

    return get(
        transform(array(regexp_extract_all(html, to_next_tag, 0)), mark_segments), 0
    )


def _strip_hidden_content(html: Column | str) -> Column:
    """Remove comments, scripts, styles and attribute values that contain markup.

    The more expensive attribute pattern only runs on pages that may contain such values.
    """
    fully_stripped = regexp_replace(
        html, f"{_HIDDEN_CONTENT_PATTERN}|{_VALUE_WITH_MARKUP_PATTERN}", "${kept}"
    )
    return when(
        _contains_pattern(html, "=", _MARKUP_START_PATTERN), fully_stripped
    ).otherwise(regexp_replace(html, _HIDDEN_CONTENT_PATTERN, ""))


def _normalize_entities(html: Column) -> Column:
    """Rewrite the HTML to use only the entities in ``_PRESERVED_ENTITIES``. Most pages need no change."""

    def normalize_token(token):
        named_value = try_element_at(_build_named_entity_map(), token)
        text = coalesce(
            when(token.startswith("&#"), _decode_numeric_entity(token)).otherwise(
                named_value
            ),
            token,
        )
        for entity, character in _ESCAPES.items():
            text = replace(text, lit(character), lit(entity))
        return when(token.startswith("&"), text).otherwise(token)

    needs_normalization = _contains_pattern(
        html, "&", f"(?!{'|'.join(entity[1:] for entity in _PRESERVED_ENTITIES)})"
    )
    tokens = regexp_extract_all(html, lit(_TEXT_OR_ENTITY_PATTERN), 0)
    return when(
        needs_normalization, array_join(transform(tokens, normalize_token), "")
    ).otherwise(html)


def _decode_entities(text: Column) -> Column:
    """Decode the preserved entities, handling ``&amp;`` last to avoid double decoding."""
    decoded = text
    for entity, character in reversed(_PRESERVED_ENTITIES.items()):
        decoded = replace(decoded, lit(entity), lit(character))
    return when(text.contains("&"), decoded).otherwise(text)


def _build_named_entity_map() -> Column:
    """Build a constant map of HTML named entities. Spark map lookups are linear, so low code points come first."""
    entries = (f"&{name}={html5[name]}" for name in sorted(html5, key=html5.get))
    return str_to_map(lit(" ".join(entries)), lit(" "), lit("="))


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode a numeric entity such as ``&#39;`` or ``&#x27;``; null if it is not a Unicode scalar value."""
    decimal = regexp_extract(entity, r"\A&#0*([0-9]{1,7});?\z", 1)
    hexadecimal = conv(
        regexp_extract(entity, r"(?i)\A&#x0*([0-9a-f]{1,6});?\z", 1), 16, 10
    )
    code_point = coalesce(hexadecimal, decimal).try_cast("int")
    return (
        when(
            code_point.between(0x80, 0x9F),
            substring(lit(_WINDOWS_1252_CHARACTERS), code_point - 0x7F, 1),
        )
        .when(code_point.between(0xD800, 0xDFFF), None)
        .when(
            code_point.between(1, 0x10FFFF),
            decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32"),
        )
    )

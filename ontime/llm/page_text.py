"""Extract the main text of web pages by diffing each page against its partner, the nearest page on the same host.

Pages with adjacent paths share a template, so each page's lines are aligned with its partner's and the shared lines
are removed. Partners are found in a globally sorted, range-partitioned list of URLs, so even a host with a third of
all pages causes no task skew. Only the partner's line hashes are joined to each page.

Diffing alone fails in two cases: menus and ads that vary between pages are not shared, and two articles may share a
sentence. Markup that identifies a line as boilerplate or article content therefore takes precedence.
"""

import json
import re
import zlib
from os.path import commonprefix

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, desc, lit
from xxhash import xxh3_64_digest

from ontime.llm.alignment import find_lcs_positions
from ontime.llm.execution import materialize_and_release_shuffles, flat_map
from ontime.llm.html_lines import ARTICLE, UNDECLARED, Line, extract_page_lines
from ontime.operators.dedup import keep_first
from ontime.operators.lookup import lookup_join
from ontime.operators.ordering import with_lag

_URL_PATTERN = re.compile(
    r"\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?P<host>[^/?#]*)(?P<path>[^?#]*)"
)
_URL_KEY = ["host", "path"]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text``, ``n_shared_lines`` and ``partner_path`` for each input row.

    The partner is the neighbour in the host's sorted paths with the longer common prefix; ties go to the preceding
    path. Paths exclude the scheme, query, fragment and trailing slash, so duplicate rows and refetches of a page are
    never paired with each other; the one with the smallest id represents the path. If diffing would remove every
    line, the partner is treated as a duplicate and no shared lines are removed.

    Pages with no partner or a null URL are filtered by markup alone. Null and empty pages produce empty text, and
    there is no limit on page length or nesting depth. Every input row produces an output row, regardless of its id.
    Extra columns are ignored, and empty input gives empty output.
    """
    raw_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        coalesce("html", lit("")),
    )
    signatures = flat_map(
        raw_pages,
        _build_page_signature,
        "host string, path string, page_id long, line_hashes binary",
    )
    deduplicated = materialize_and_release_shuffles(
        keep_first(signatures, _URL_KEY, [asc_nulls_last("page_id"), "line_hashes"])
    )
    templates = deduplicated.select(
        "host", col("path").alias("partner_path"), "line_hashes"
    )
    partners = materialize_and_release_shuffles(
        _find_nearest_paths(deduplicated.select(*_URL_KEY)).join(
            templates, ["host", "partner_path"]
        )
    )

    # Reparsing is cheaper than keeping the text of every page on disk between phases.
    parsed = flat_map(
        raw_pages,
        _extract_compressed_lines,
        "page_id long, url string, host string, path string, lines binary",
    )
    paired = lookup_join(parsed, partners, _URL_KEY).select(
        "page_id", "url", "lines", "partner_path", "line_hashes"
    )
    output_schema = "page_id long, url string, text string, n_shared_lines long, partner_path string"
    return flat_map(paired, _remove_template_lines, output_schema)


def select_main_lines(
    lines: list[Line], partner_hashes: bytes
) -> tuple[list[str], int]:
    """Return the main content lines and the total number of lines aligned with the partner page."""
    sequences = (
        np.frombuffer(hashes, np.int64)
        for hashes in (line_hashes(lines), partner_hashes)
    )
    shared_indices = set(find_lcs_positions(*sequences))
    main_lines = [
        text
        for i, (text, zone) in enumerate(lines)
        if zone == ARTICLE or zone == UNDECLARED and i not in shared_indices
    ]
    return main_lines or [text for text, zone in lines if zone == UNDECLARED], len(
        shared_indices
    )


def line_hashes(lines: list[Line]) -> bytes:
    return b"".join(xxh3_64_digest(text.encode()) for text, _ in lines)


def _find_nearest_paths(paths: DataFrame) -> DataFrame:
    neighbours = with_lag(paths, ["host"], ["path"], "path", "earlier").filter(
        "earlier IS NOT NULL"
    )
    candidate_pairs = flat_map(
        neighbours,
        _build_symmetric_pairs,
        "host string, path string, partner_path string, closeness int",
    )
    return keep_first(
        candidate_pairs, _URL_KEY, [desc("closeness"), "partner_path"]
    ).drop("closeness")


def _build_symmetric_pairs(host: str, path: str, earlier: str) -> list[tuple]:
    prefix_length = len(commonprefix([path, earlier]))
    return [(host, path, earlier, prefix_length), (host, earlier, path, prefix_length)]


def _place(url: str | None) -> tuple[str, str]:
    url_match = _URL_PATTERN.match(url or "")
    return url_match["host"].lower(), url_match["path"].rstrip("/")


def _build_page_signature(
    page_id: int | None, url: str | None, html: str
) -> list[tuple]:
    """Return the page's signature row. Pages with no host or text cannot identify a template and are skipped."""
    host, path = _place(url)
    hashes = line_hashes(extract_page_lines(html)) if host else b""
    return [(host, path, page_id, hashes)] if hashes else []


def _extract_compressed_lines(
    page_id: int | None, url: str | None, html: str
) -> list[tuple]:
    return [
        (
            page_id,
            url,
            *_place(url),
            zlib.compress(
                json.dumps(extract_page_lines(html), ensure_ascii=False).encode()
            ),
        )
    ]


def _remove_template_lines(
    page_id: int | None,
    url: str | None,
    packed: bytes,
    partner_path: str | None,
    partner_hashes: bytes | None,
) -> list[tuple]:
    main_lines, n_shared_lines = select_main_lines(
        json.loads(zlib.decompress(packed)), partner_hashes or b""
    )
    return [(page_id, url, "\n".join(main_lines), n_shared_lines, partner_path)]

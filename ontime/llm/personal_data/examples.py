"""Synthetic training sentences for corpora without labelled spans. All values are randomly generated.

In a value template, ``#`` is a digit, ``^`` an uppercase letter or digit, ``~`` a hexadecimal digit and ``*`` any
letter or digit. ``{word}``, ``{Word}``, ``{byte}`` and ``{card}`` are a pseudo-word, a capitalised pseudo-word, a
number up to 255 and a card number; ``{no_card}`` has an invalid check digit. In a context template, ``{}`` is the
placeholder for the value.
"""

import re
import string
from collections.abc import Iterator
from random import Random

from ontime.llm.personal_data.patterns import Span, is_card_number

_BARE_CONTEXTS = ("{}", "{}", "{},", "{}.", "({})")

# (kind, value templates, context templates). Entries with kind None are hard negatives that resemble personal data.
_TEMPLATES = (
    (
        "email",
        (
            "{word}@{word}.com",
            "{word}.##@{word}#.{word}.org",
            "{word}_{word}@{word}.net",
        ),
        (*_BARE_CONTEXTS, "mail {}"),
    ),
    (
        "email",
        (
            "{word} [at] {word} [dot] com",
            "{word}.{word} (at) {word}.org",
            "{word}[at]{word}.net",
        ),
        _BARE_CONTEXTS,
    ),
    (
        "ip",
        ("{byte}.{byte}.{byte}.{byte}", "2001:db8:~~~~::~~~#", "~~~#" + ":~~~~" * 7),
        (*_BARE_CONTEXTS, "host {}"),
    ),
    ("card", ("{card}",), (*_BARE_CONTEXTS, "card {}")),
    (
        "phone",
        ("+# (###) ###-####", "+## ## #### ####", "+###########", "+## # ## ## ## ##"),
        (*_BARE_CONTEXTS, "call {}"),
    ),
    (
        "phone",
        ("(###) ###-####", "###-###-####", "###.###.####"),
        (*_BARE_CONTEXTS, "call {}", "phone: {}"),
    ),
    (
        "phone",
        ("0## #### ####", "0### #######", "##########"),
        ("call {}", "phone: {}", "tel. {}", "fax {}"),
    ),
    ("national_id", ("###-##-####",), (*_BARE_CONTEXTS, "SSN {}")),
    (
        "secret",
        ("AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32),
        (*_BARE_CONTEXTS, "key {}"),
    ),
    (
        "secret",
        tuple(
            symbol * length for symbol in "~*" for length in (10, 14, 18, 24, 32, 40)
        ),
        (
            "password={}",
            "password: {}",
            'token = "{}"',
            "api_key={}",
            "secret: '{}'",
            "Bearer {}",
        ),
    ),
    (
        "name",
        ("{Word} {Word}", "{Word}"),
        ("Mr. {}", "Mrs. {}", "Ms. {}", "Dr. {}", "Prof. {}", "Dear {},"),
    ),
    (
        "name",
        ("{Word} {Word}", "{Word} {Word} {Word}"),
        ("my name is {}", "name: {}", "regards, {}"),
    ),
    (
        "address",
        (
            "## {Word} Street",
            "### {Word} {Word} Road",
            "#### {Word} Avenue",
            "# {Word} Lane",
        ),
        _BARE_CONTEXTS,
    ),
    (
        None,
        ("#", "##", "###", "####", "#.#", "#.##", "#,###", "#.##.#", "#th", "{word}#"),
        (*_BARE_CONTEXTS, "Version {}."),
    ),
    (
        None,
        (
            "####-##-##",
            "##/##/####",
            "##:##:##",
            "####-####",
            "## {Word} ####",
            "{Word} ##, ####",
        ),
        _BARE_CONTEXTS,
    ),
    (
        None,
        (
            "# ## ### ##",
            "#### #### ####",
            "### ### ###",
            "#.# #.# #.#",
            "9##.{byte}.3##.{byte}",
        ),
        _BARE_CONTEXTS,
    ),
    (
        None,
        ("#" * 8, "#" * 10, "#" * 13, "978-#-###-#####-#", "^^-#####"),
        (*_BARE_CONTEXTS, "order {}", "ISBN {}"),
    ),
    (None, ("{no_card}",), _BARE_CONTEXTS),
    (
        None,
        ("~" * 8, "~" * 18, "~" * 32, "~" * 40, "{word}#{word}##", "{word}####"),
        (*_BARE_CONTEXTS, "commit {}", "id={}"),
    ),
    (
        None,
        ("{Word} {Word}", "{Word} {Word} {Word}", "The {Word} {Word}"),
        (*_BARE_CONTEXTS, "is {}", "the {}", "title: {}"),
    ),
    (
        None,
        ("{Word} {Word}",),
        ("{word}. {}", "{word}. {}.", "{Word}. {}", "{word}, {}", "{word}. {},"),
    ),
    (
        None,
        ("{Word} {Word}", "{Word} {Word} {Word}"),
        ("{word}. {}", "{word} {}", "{word}: {}", "the. {}", "{}"),
    ),
    (
        None,
        (
            "{Word} {Word}",
            "^^^ {Word} {Word}",
            "{Word} {Word}, {word} #",
            "(c) #### {Word} {Word}",
        ),
        _BARE_CONTEXTS,
    ),
)
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase + string.digits,
    "~": string.digits + "abcdef",
    "*": string.ascii_letters + string.digits,
}
_COMMON_WORDS = "a and at by for from in is it of on or that the to was with".split()


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` ``(text, spans)`` examples, each with one or two generated values among filler words."""
    rng = Random(seed)
    for _ in range(count):
        text, spans = "", []
        for _ in range(rng.choice((1, 1, 2))):
            kind, value_templates, context_templates = rng.choice(_TEMPLATES)
            prefix, suffix = _render_random_template(context_templates, rng).split("{}")
            value = _render_random_template(value_templates, rng)
            text += _generate_filler(rng) + prefix
            spans += [Span(kind, len(text), len(text) + len(value))] if kind else []
            text += f"{value}{suffix} "
        yield text + _generate_filler(rng), spans


def _render_random_template(templates: tuple[str, ...], rng: Random) -> str:
    return re.sub(
        r"[#^~*]|\{\w+\}",
        lambda match: _fill_placeholder(match[0], rng),
        rng.choice(templates),
    )


def _generate_filler(rng: Random) -> str:
    words = (
        rng.choice((rng.choice(_COMMON_WORDS), _generate_word(rng)))
        for _ in range(rng.randrange(5))
    )
    cased_words = (word.capitalize() if rng.random() < 0.08 else word for word in words)
    return "".join(word + rng.choice([" "] * 10 + [", ", ". "]) for word in cased_words)


def _fill_placeholder(placeholder: str, rng: Random) -> str:
    match placeholder:
        case "{word}":
            return _generate_word(rng)
        case "{Word}":
            return _generate_word(rng).capitalize()
        case "{byte}":
            return str(rng.randrange(256))
        case "{card}" | "{no_card}":
            payload = "".join(rng.choices(string.digits, k=15))
            check_digits = [
                digit
                for digit in string.digits
                if is_card_number(payload + digit) == (placeholder == "{card}")
            ]
            return rng.choice(("", "", " ", "-")).join(
                re.findall("....", payload + rng.choice(check_digits))
            )
    return rng.choice(_PLACEHOLDER_ALPHABETS[placeholder])


def _generate_word(rng: Random) -> str:
    return "".join(
        rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou")
        for _ in range(rng.randint(1, 5))
    )

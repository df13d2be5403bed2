"""Synthetic training data to bootstrap the PII tagger. All values are generated from templates.

Only common formats are covered. Add labelled sentences from your own corpus for better results.
"""

from __future__ import annotations

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from aislewise.sources.tables import create_local_table

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Placeholders: # digit, ~ hex digit, ^ uppercase letter or digit, $ word, & capitalised word, % IP octet.
# Each PII kind maps to (context prefixes, standalone templates, templates that require a prefix).
TEMPLATES_BY_KIND = {
    "email": (
        ["email", "mail:", "write to", "contact"],
        [
            "$@$.com",
            "$.$@$.org",
            "$.##@$#.$.com",
            "$_$#@$.$.net",
            "$ at $ dot com",
            "$.$ at $ dot org",
            "$ [at] $ [dot] net",
            "$ (at) $ (dot) com",
            "$[at]$.org",
            "$.## [at] $.com",
            "$ @ $.com",
        ],
        [],
    ),
    "phone": (
        ["call", "phone:", "tel.", "mobile", "fax"],
        [
            "+1 (###) ###-####",
            "+## ## #### ####",
            "+###########",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
        ],
        ["### ### ####", "0### #######", "###-####", "##########", "0# ## ## ## ##"],
    ),
    "ip": (
        ["ip", "host", "from"],
        [
            "%.%.%.%",
            "1#.%.%.%",
            "1##.%.#.%",
            "2001:db8:~~~~::~~~~",
            "2001:db8:~~~:~~~~:~~~~:~~~~:~~~:~~~~",
        ],
        [],
    ),
    "card": (
        ["card", "visa", "card number"],
        [
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "#### ###### #####",
            "###############",
        ],
        [],
    ),
    "national_id": (
        ["ssn", "ssn:", "social security number", "passport"],
        ["###-##-####"],
        ["#########"],
    ),
    "bank_account": (
        ["iban", "iban:", "account"],
        [
            "DE####################",
            "FR#########################",
            "DE## #### #### #### #### ##",
        ],
        [],
    ),
    "secret": (
        [
            "password=",
            "password:",
            "passwd=",
            'token = "',
            "token:",
            "api_key=",
            'secret = "',
            "bearer",
        ],
        [
            "AKIA" + "^" * 16,
            "AKIA^^^^#^^^^^^#^^^^",
            "ghp_" + "~^" * 18,
            "sk-" + "^~" * 16,
        ],
        ["~" * 18, "~" * 32, "~" * 40, "&####", "$#^~#^~"],
    ),
    "name": (
        ["my name is", "Mr.", "Mrs.", "Ms.", "Dr.", "Prof.", "Name:", "signed by"],
        [],
        ["& &", "& &", "& &-&"],
    ),
    "address": (
        ["lives at", "address:", "ship to"],
        [
            "### & Street",
            "## & Avenue",
            "#### & & Road",
            "# & Lane",
            "### & St",
            "## & Drive",
        ],
        [],
    ),
}

# Hard negatives: templates that resemble PII but are not.
NON_PII_TEMPLATES = [
    "Version #.#.",
    "version #.",
    "v#.##.#",
    "####-##-##",
    "##/##/####",
    "##:##",
    "in ####",
    "### $",
    "#,###",
    "##.##",
    "page ##",
    "(####)",
    "No. ######",
    "order ##########",
    "ISBN ###-#-##-######-#",
    "####-####",
    "Copyright #### & &",
    "commit " + "~" * 40,
    "sha " + "~" * 32,
    "~" * 18,
    "https://$.com/$/##",
    "www.$.org",
    "$.py",
    "$_$",
    "$=#",
    "@$",
    "& &",
    "& & &",
    "the & &,",
    "& & License,",
    "& | & | $",
    "### ### ###",
    "## ## ## ##",
    "## &",
    "$##",
    "^^^-#",
    "at $",
    "$ at the $",
    "the password is",
    "a token of",
    "the name is",
    "call $",
    "the street",
    "dot",
    "by &",
    "is &",
]

_SYLLABLE_COUNTS = [1, 2, 2, 3, 3, 4, 5, 7, 12]
_COMMON_WORDS = "the of and to in is was for with on at by from a an my please or it de la le und der el".split()


def generate_synthetic_spans(
    spark: SparkSession, n_examples: int = 1800, seed: int = 0
) -> DataFrame:
    """Generate ``(text, spans)`` rows of filler text, most of which contain one labelled PII span."""
    rng = Random(seed)
    return create_local_table(
        spark, [_generate_example(rng) for _ in range(n_examples)], LABELLED_SCHEMA
    )


def _generate_example(rng: Random) -> tuple[str, list[dict]]:
    words_before = _generate_filler(rng)
    words_after = _generate_filler(rng)
    if rng.random() < 0.4:
        return (
            " ".join(
                [
                    *words_before,
                    _fill_template(rng.choice(NON_PII_TEMPLATES), rng),
                    *words_after,
                ]
            ),
            [],
        )
    # Oversample secrets: keys and passwords vary far more than the values of any other kind.
    kind = rng.choice([*TEMPLATES_BY_KIND, "secret", "secret"])
    prefixes, standalone_templates, prefixed_templates = TEMPLATES_BY_KIND[kind]
    template = rng.choice(standalone_templates + prefixed_templates)
    prefix = (
        rng.choice(prefixes)
        if template in prefixed_templates or rng.random() < 0.3
        else ""
    )
    left_context = " ".join([*words_before, prefix]) + (
        "" if not prefix or prefix[-1] in '="' else " "
    )
    value = _fill_template(template, rng)
    suffix = '"' if prefix.endswith('"') else rng.choice(["", "", "", ".", ","])
    span = {
        "kind": kind,
        "start": len(left_context),
        "end": len(left_context) + len(value),
    }
    return " ".join([left_context + value + suffix, *words_after]), [span]


def _generate_filler(rng: Random) -> list[str]:
    """Generate short prose, or occasionally long runs, headings and lists, so the tagger learns span boundaries."""
    case_weights = rng.choices([[16, 3, 0], [1, 9, 0], [0, 1, 9]], [8, 2, 1])[0]
    punctuation_weights = rng.choices(
        [[8, 1, 1], [1, 0, 0], [1, 4, 0], [1, 0, 4]], [6, 2, 1, 1]
    )[0]

    def sample_word() -> str:
        text = (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else _generate_word(rng, rng.choice(_SYLLABLE_COUNTS))
        )
        apply_case = rng.choices([str.lower, str.capitalize, str.upper], case_weights)[
            0
        ]
        return apply_case(text) + rng.choices(["", ".", ","], punctuation_weights)[0]

    return [sample_word() for _ in range(rng.choice([0, 1, 2, 3, 4, 6, 24]))]


def _generate_word(rng: Random, n_syllables: int) -> str:
    return "".join(
        rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou") for _ in range(n_syllables)
    )


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "~": lambda: rng.choice("0123456789abcdef"),
        "^": lambda: rng.choice(string.ascii_uppercase + "234567"),
        "$": lambda: _generate_word(rng, rng.randint(1, 4)),
        "&": lambda: _generate_word(rng, rng.randint(2, 4)).capitalize(),
        "%": lambda: str(rng.randrange(256)),
    }
    return re.sub("[#~^$&%]", lambda match: generators[match[0]](), template)

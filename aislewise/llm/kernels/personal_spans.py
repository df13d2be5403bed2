"""PII detection for a batch of texts, combining validated regex matches with CRF tagger predictions."""

from __future__ import annotations

import ipaddress
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.llm.kernels.crf import CrfTagger
from aislewise.llm.kernels.word_shapes import EDGE_PUNCTUATION

SPANS_TYPE = "array<struct<start: int, end: int, kind: string, by_pattern: boolean>>"


class DetectedSpan(NamedTuple):
    start: int
    end: int
    kind: str
    by_pattern: bool


class PiiPattern(NamedTuple):
    """A PII detection rule.

    ``hint`` is a prefilter regex: texts that do not match it cannot contain a span. Group 1 of the ``search`` regex
    is reported as a span if the ``passes`` validator accepts it.
    """

    hint: str
    search: str
    passes: Callable[[str], bool]


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _has_valid_octets(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


def _is_card_number(value: str, min_digits: int) -> bool:
    """Return whether the value has ``min_digits`` to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(value)[::-1]
    products = (int(digit) << position % 2 for position, digit in enumerate(digits))
    return (
        min_digits <= len(digits) <= 19
        and sum(product // 10 + product % 10 for product in products) % 10 == 0
    )


# The second alternative, where present, consumes a long run on which the first has failed, so that the regex engine
# does not retry and fail again from every later character.
PATTERNS = {
    "email": PiiPattern(
        "@",
        r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]{16,}",
        bool,
    ),
    "ip": PiiPattern(
        r"[0-9]\.[0-9]+\.[0-9]",
        r"([0-9]+(?:\.[0-9]+){3})|[0-9]{16,}",
        _has_valid_octets,
    ),
    "card": PiiPattern(
        "(?:[0-9][ -]?){16}",
        r"([0-9](?:[ -]?[0-9])+)",
        lambda value: _is_card_number(value, 16),
    ),
    "phone": PiiPattern(
        r"\+[0-9]",
        r"(\+[0-9][ ().0-9-]+[0-9])",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}

# Word shape features do not capture check digits, value ranges or whole spans, so tagger predictions of these kinds
# are validated too.
_PLAUSIBILITY_CHECKS = {
    "email": lambda value: all(
        re.search(regex, value, re.IGNORECASE)
        for regex in (r"@|\bat\b", r"\.\w|\bdot\b")
    ),
    "ip": _is_ip_address,
    "card": lambda value: _is_card_number(value, 13),
    "phone": lambda value: 7 <= len(_extract_digits(value)) <= 15,
}


def find(texts: pa.Array, tagger: CrfTagger) -> list[list[DetectedSpan]]:
    """Return the PII spans of each text, sorted by start. Tagger spans that overlap a regex span are dropped."""
    row_spans: list[list[DetectedSpan]] = [[] for _ in range(len(texts))]
    strings = texts.to_numpy(zero_copy_only=False)
    for kind, (prefilter, regex, is_valid) in PATTERNS.items():
        for row in np.flatnonzero(pc.match_substring_regex(texts, prefilter)):
            matches = re.finditer(regex, strings[row])
            row_spans[row] += [
                DetectedSpan(*match.span(), kind, True)
                for match in matches
                if match[1] and is_valid(match[1])
            ]
    regex_bounds = [
        [bound for span in _merge_spans(spans) for bound in span[:2]]
        for spans in row_spans
    ]
    for row, kind, start, end in tagger.tag(texts):
        start, end = _trim_span(strings[row], start, end)
        next_idx = bisect_right(regex_bounds[row], start)
        is_disjoint = next_idx % 2 == 0 and all(
            end <= bound for bound in regex_bounds[row][next_idx : next_idx + 1]
        )
        if (
            start < end
            and is_disjoint
            and _PLAUSIBILITY_CHECKS.get(kind, bool)(strings[row][start:end])
        ):
            row_spans[row].append(DetectedSpan(start, end, kind, False))
    return [sorted(spans) for spans in row_spans]


def span_lists(texts: pa.Array, tagger: CrfTagger) -> pa.Array:
    fields = zip(
        DetectedSpan._fields, [pa.int32(), pa.int32(), pa.string(), pa.bool_()]
    )
    return pa.array(find(texts, tagger), pa.list_(pa.struct(list(fields))))


def redacted(texts: pa.Array, tagger: CrfTagger) -> pa.Array:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, merging overlapping spans first."""
    results = []
    for text, spans in zip(texts.to_pylist(), find(texts, tagger)):
        parts, cursor = [], 0
        for start, end, kind, _ in _merge_spans(spans):
            parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = end
        results.append("".join([*parts, text[cursor:]]))
    return pa.array(results, pa.string())


def _merge_spans(spans: list[DetectedSpan]) -> Iterator[DetectedSpan]:
    current = None
    for span in sorted(spans):
        if current and span.start < current.end:
            current = current._replace(end=max(current.end, span.end))
            continue
        if current:
            yield current
        current = span
    if current:
        yield current


def _trim_span(text: str, start: int, end: int) -> tuple[int, int]:
    """Trim surrounding punctuation from a span, keeping a leading parenthesis that is closed inside it."""
    value = text[start:end].rstrip(EDGE_PUNCTUATION)
    trimmed = (
        value
        if value.startswith("(") and ")" in value
        else value.lstrip(EDGE_PUNCTUATION)
    )
    return start + len(value) - len(trimmed), start + len(value)

"""Detection and redaction of personal data (PII)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.batching import apply_kernel, sanitize_text
from aislewise.llm.kernels import personal_spans
from aislewise.llm.kernels.crf import CrfTagger
from aislewise.llm.rows import bounded_sample

PATTERN_KINDS = tuple(personal_spans.PATTERNS)


@dataclass(frozen=True)
class PersonalDataFinder:
    """Detects well-formed emails, IP addresses, card and phone numbers by pattern, and other PII with a trained tagger.

    The tagger is a conditional random field over word shapes, decoded by Viterbi for all lines of a batch at once.
    No shuffle is needed: every input row, including duplicates, is returned once with all its columns. Texts are not
    truncated, and a null or empty text has no spans.
    """

    tagger: CrfTagger

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_examples: int = 5000,
        n_steps: int = 80,
        penalty: float = 0.1,
    ) -> PersonalDataFinder:
        """Train on at most ``max_examples`` sentences or short passages, each with a ``text`` and its ``spans``.

        A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Examples are deduplicated, and
        spans with null fields are ignored. Without any labelled spans, the finder uses pattern matching only.
        """
        examples = labelled.select(sanitize_text().alias("text"), "spans").distinct()
        rows = bounded_sample(
            examples.withColumn("key", F.xxhash64("text", "spans")), "key", max_examples
        ).collect()
        raw_spans = [
            [(span.kind, span.start, span.end) for span in row.spans or [] if span]
            for row in rows
        ]
        valid_spans = [
            [span for span in spans if None not in span] for spans in raw_spans
        ]
        return cls(CrfTagger([row.text for row in rows], valid_spans, n_steps, penalty))

    def find(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``spans``, an array of ``(start, end, kind, by_pattern)`` sorted by ``start``.

        Spans from different patterns may overlap; tagger spans never overlap any other span.
        """
        kernel = partial(personal_spans.span_lists, tagger=self.tagger)
        return docs.withColumn(
            "spans", apply_kernel(kernel, sanitize_text(), personal_spans.SPANS_TYPE)
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each detected span in ``text`` with a tag such as ``[EMAIL]``. A null text stays null."""
        redacted = apply_kernel(
            partial(personal_spans.redacted, tagger=self.tagger),
            sanitize_text(),
            "string",
        )
        return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))

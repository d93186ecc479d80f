"""PII detectors for contact details and payment card numbers in free text."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_matches(
    text: Column, pattern: str, replacement: Callable[[Column], Column]
) -> Column:
    """Like `regexp_replace`, with each replacement computed from its match."""
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    segments = F.zip_with(
        F.split(text, pattern),
        F.transform(matches, replacement),
        lambda prefix, replaced: F.concat_ws("", prefix, replaced),
    )
    return F.array_join(segments, "")


@dataclass(frozen=True)
class Detector:
    """A named Java regular expression. If `luhn` is set, matches must pass the Luhn checksum."""

    name: str
    pattern: str
    luhn: bool = False

    def redact(self, text: Column) -> Column:
        """Replace each finding with the detector's name in square brackets."""
        label = f"[{self.name}]"
        if not self.luhn:
            return F.regexp_replace(
                text, self.pattern, re.sub(r"[\\$]", r"\\\g<0>", label)
            )
        return replace_matches(
            text,
            self.pattern,
            lambda match: F.when(_passes_luhn(match), label).otherwise(match),
        )

    def count(self, text: Column) -> Column:
        """Count the findings in `text`."""
        matches = F.regexp_extract_all(text, F.lit(self.pattern), 0)
        return F.array_size(F.filter(matches, _passes_luhn) if self.luhn else matches)


def _passes_luhn(match: Column) -> Column:
    return F.call_function("luhn_check", F.regexp_replace(match, "[^0-9]", ""))


def _with_word_boundaries(pattern: str) -> str:
    return f"(?<![A-Za-z0-9]){pattern}(?![A-Za-z0-9])"


# Anchor to the end of the previous match or the start of a run of local-part characters.
# This finds the same matches, but in linear rather than quadratic time on long words.
_EMAIL_LOCAL_PART_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"

BUILT_IN_DETECTORS = {
    detector.name: detector
    for detector in (
        Detector("EMAIL", _EMAIL_LOCAL_PART_PATTERN + r"@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"),
        Detector(
            "CARD", _with_word_boundaries(r"[0-9]{4}(?:[ -]?[0-9]{4}){3}"), luhn=True
        ),
        Detector("IPV4", _with_word_boundaries(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}")),
        Detector("PHONE", _with_word_boundaries(r"[0-9]{3}[-. ][0-9]{3}[-. ][0-9]{4}")),
    )
}

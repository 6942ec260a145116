"""Normalise place names using built-in column expressions.

Spark has no Unicode normalisation function. However, ASCII folding works character by character,
so a translation table generated from `unicodedata` gives the same result for every input without
leaving the JVM.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    substring,
    transform,
    translate,
    trim,
    try_element_at,
    when,
)

from placewise.functions.columns import collection_literal

# ASCII replacements for letters and quotation marks that have no Unicode decomposition.
ASCII_REPLACEMENTS = {
    "ß": "ss",
    "æ": "ae",
    "Æ": "AE",
    "ø": "o",
    "Ø": "O",
    "ł": "l",
    "Ł": "L",
    "‘": "'",
    "’": "'",
}

# No character beyond the first two Unicode planes decomposes into ASCII.
_DECOMPOSABLE = range(0x20000)

# Matches trailing Unicode whitespace and the four ASCII separators. The lookbehind anchors matches
# to the start of a run, which keeps the search linear.
_TRAILING_SPACE = r"(?U)(?<![\s\x1c-\x1f])[\s\x1c-\x1f]++\z"


def fold_key(text: Column | str) -> Column:
    """Lowercase, decompose (NFKD) and drop non-ASCII: `São João` becomes `sao joao`."""
    return _translate_chars(text, _fold_char)


def spelling(text: Column | str) -> Column:
    """Fold and trim text, so names differing only in case, accents or outer spaces are equal."""
    return trim(fold_key(text))


def transliterate(text: Column | str) -> Column:
    """Transliterate to ASCII, preserving case: `Straße` becomes `Strasse`."""
    return _translate_chars(text, _transliterate_char)


def title_case(ascii_text: Column | str) -> Column:
    """Capitalise every run of letters: `pingo-d'agua` gives `Pingo-D'Agua`."""

    def capitalise(word: Column) -> Column:
        initial = translate(
            substring(word, 1, 1), string.ascii_lowercase, string.ascii_uppercase
        )
        return concat(initial, substr(word, lit(2)))

    lowered = translate(ascii_text, string.ascii_uppercase, string.ascii_lowercase)
    return array_join(transform(split(lowered, "(?<=[^a-z])"), capitalise), "")


def lookup_key(text: Column | str) -> Column:
    """Lowercase and strip all trailing whitespace, preserving accents and leading whitespace."""
    return regexp_replace(lower(text), _TRAILING_SPACE, "")


def slugify(text: Column | str) -> Column:
    """Convert a name to a URL slug: lowercase ASCII with each space replaced by a hyphen."""
    return translate(
        transliterate(text), string.ascii_uppercase + " ", string.ascii_lowercase + "-"
    )


def _normalize_to_ascii(text: str) -> str:
    return "".join(filter(str.isascii, unicodedata.normalize("NFKD", text)))


def _fold_char(character: str) -> str:
    return _normalize_to_ascii(character.lower())


def _transliterate_char(character: str) -> str:
    return ASCII_REPLACEMENTS.get(character) or _normalize_to_ascii(character)


@cache
def _build_translation_tables(
    rule: Callable[[str], str],
) -> tuple[str, str, dict[str, str]]:
    """Return a rule's source and target strings for `translate`, and its multi-character map."""
    replacements = {
        old: new
        for old in map(chr, _DECOMPOSABLE)
        if (new := rule(old)) not in ("", old)
    }
    single_char = {old: new for old, new in replacements.items() if len(new) == 1}
    multi_char = {old: new for old, new in replacements.items() if len(new) > 1}
    return "".join(single_char), "".join(single_char.values()), multi_char


def _translate_chars(text: Column | str, rule: Callable[[str], str]) -> Column:
    """Replace each character with the ASCII string, possibly empty, that `rule` returns for it."""
    source_chars, target_chars, multi_char = _build_translation_tables(rule)
    expansions = collection_literal(multi_char, "map<string,string>")
    # After `translate`, nearly every string is a single ASCII run. Each remaining character is
    # either expanded or missing from the map, in which case `array_join` skips the resulting null.
    segments = regexp_extract_all(
        translate(text, source_chars, target_chars), lit(r"(?s)\p{ASCII}+|."), 0
    )
    ascii_segments = transform(
        segments,
        lambda segment: when(F.ascii(segment) < 128, segment).otherwise(
            try_element_at(expansions, segment)
        ),
    )
    return array_join(ascii_segments, "")

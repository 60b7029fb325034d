"""Text cleaning as composed built-in column expressions.

The cleaning steps, in order, are the ones the classifier was trained with:

1. ``squeeze_spaces``: remove characters up to U+0020 at both ends and collapse
   runs of two or more spaces into one (inner tabs and new lines stay);
2. ``translate_slang``: replace whole space-separated tokens found in the rule
   dictionary, case-sensitive, in a single pass;
3. ``strip_punctuation``: delete the 32 ASCII punctuation characters;
4. ``lower_rtrim``: lower-case and drop trailing spaces; text that becomes only
   spaces gives "".

Everything stays inside the JVM; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed at both ends: everything up to and including the space.
EDGE_CHARACTERS = "".join(chr(c) for c in range(0x21))  # U+0000 to U+0020
# The 32 ASCII punctuation characters deleted from cleaned text, as the
# java.util.regex class: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCTUATION = r"\p{Punct}"


def squeeze_spaces(text: Column) -> Column:
    """Remove characters up to U+0020 at both ends; collapse runs of spaces."""
    return F.regexp_replace(F.btrim(text, F.lit(EDGE_CHARACTERS)), " {2,}", " ")


def translate_slang(text: Column, rules: Column | None) -> Column:
    """Replace each token that is a key of ``rules`` by its value. The dictionary is a
    list of small maps, a key being in the one that :func:`rule_place` gives, so that
    a token is compared with a few keys however many rules there are."""
    if rules is None:
        return text

    def replaced(token: Column) -> Column:
        return F.coalesce(F.try_element_at(F.get(rules, rule_place(token, F.size(rules))), token), token)

    return F.array_join(F.transform(F.split(text, " ", -1), replaced), " ")


def is_listed(token: Column, rules: Column) -> Column:
    """Whether ``token`` is a key of the dictionary ``rules``."""
    return F.coalesce(F.map_contains_key(F.get(rules, rule_place(token, F.size(rules))), token), F.lit(False))


def rule_place(token: Column, places: Column) -> Column:
    return F.pmod(F.xxhash64(token), places).cast("int")


def strip_punctuation(text: Column) -> Column:
    """Delete ASCII punctuation; marks of other scripts stay."""
    return F.regexp_replace(text, ASCII_PUNCTUATION, "")


def lower_rtrim(text: Column) -> Column:
    """Lower-case and drop trailing spaces."""
    return F.lower(F.rtrim(text))


def normalize(text: Column, rules: Column | None = None) -> Column:
    """The full cleaning chain; a null text is cleaned as ""."""
    text = F.coalesce(text, F.lit(""))
    return lower_rtrim(strip_punctuation(translate_slang(squeeze_spaces(text), rules)))


def split_tokens(text: Column) -> Column:
    """Split on every single space. Leading and inner empty tokens stay,
    trailing empty tokens are dropped (so a text of only spaces has no token),
    and "" gives one empty token."""
    stripped = F.regexp_replace(text, " +\\z", "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )

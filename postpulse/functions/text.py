"""Text normalization and extraction of words, hashtags and mentions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.basic import ColumnOrName, to_column
from postpulse.settings import HASHTAG, KINDS, MENTION

_TOKEN_PREFIXES = {HASHTAG: "#", MENTION: "@"}
_WORD_CHARACTER = r"\p{L}\p{Nd}_"
# Java regex matches enumerated characters via a lookup table, about twice as fast as the range a-z.
_PLAIN_WORD = f"[{ascii_lowercase}']+"


def _is_ascii(text: ColumnOrName) -> Column:
    return F.length(text) == F.octet_length(text)


def strip_non_ascii(text: ColumnOrName) -> Column:
    """Remove characters above U+007F, leaving the rest of the text unchanged."""
    stripped = F.regexp_replace(text, r"[^\x00-\x7f]+", "")
    return F.when(_is_ascii(text), to_column(text)).otherwise(stripped)


def split_on_spaces(text: ColumnOrName) -> Column:
    """Strip non-ASCII characters and split on spaces, keeping empty strings."""
    return F.split(strip_non_ascii(text), " ")


def is_token(word: ColumnOrName) -> Column:
    """Check whether a word is a hashtag or mention: `#` or `@` plus at least one character."""
    return F.substring(word, 1, 1).isin(*_TOKEN_PREFIXES.values()) & (
        F.length(word) > 1
    )


def tokens(text: ColumnOrName, kinds: tuple[str, ...] = KINDS) -> Column:
    """Extract the `split_on_spaces` words that are tokens of `kinds`, in order, with duplicates.

    Case and punctuation are preserved, so `#a`, `#A` and `#a,` are three distinct tokens.
    """
    prefix = f"[{''.join(_TOKEN_PREFIXES[kind] for kind in kinds)}]"
    return F.regexp_extract_all(
        strip_non_ascii(text), F.lit(f"{prefix}(?<![^ ]{prefix})[^ ]+"), 0
    )


def hashtags(text: ColumnOrName) -> Column:
    """Extract the `tokens` that start with `#`."""
    return tokens(text, (HASHTAG,))


def token_kind(token: ColumnOrName) -> Column:
    """Classify a token as `hashtag` or `mention`."""
    return F.when(
        to_column(token).startswith(_TOKEN_PREFIXES[HASHTAG]), HASHTAG
    ).otherwise(MENTION)


def mentioned_accounts(text: ColumnOrName) -> Column:
    """Extract the lowercase account name from each mention: `@Ab:` and `@ab` both yield `ab`."""
    return F.regexp_extract_all(
        F.lower(strip_non_ascii(text)), F.lit(r"@(?<![^ ]@)(\w+)"), 1
    )


def account_name(screen_name: ColumnOrName) -> Column:
    """Lowercase the ASCII letters in a screen name, leaving other characters unchanged."""
    translated = F.translate(screen_name, ascii_uppercase, ascii_lowercase)
    return F.when(_is_ascii(screen_name), F.lower(screen_name)).otherwise(translated)


def extract_words(text: ColumnOrName) -> Column:
    """Extract words for sentiment scoring: runs of a-z and apostrophes in lowercased ASCII text."""
    return F.regexp_extract_all(F.lower(strip_non_ascii(text)), F.lit(_PLAIN_WORD), 0)


def hashtag_spellings(text: ColumnOrName) -> Column:
    """Extract hashtags as written, in any script, without the `#` or trailing punctuation."""
    pattern = f"(?:^|[^{_WORD_CHARACTER}])#([{_WORD_CHARACTER}]+)"
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def unicode_lower(text: ColumnOrName) -> Column:
    """Lowercase text using Unicode rules, independent of the system locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def multiset_intersection_size(left: Column, right: Column) -> Column:
    """Count the elements common to two string arrays, including duplicates.

    Makes a single pass over both arrays in sorted order, matching each right element to an
    equal, still unmatched left element.
    """

    def tag_side(values: Column, is_right: bool) -> Column:
        return F.transform(
            values,
            lambda value: F.struct(
                value.alias("value"), F.lit(is_right).alias("is_right")
            ),
        )

    def make_state(
        value: Column, unmatched_count: Column, match_count: Column
    ) -> Column:
        return F.struct(
            value.alias("value"),
            unmatched_count.alias("slots"),
            match_count.alias("shared"),
        )

    def update_state(acc: Column, item: Column) -> Column:
        unmatched_count = F.when(acc["value"] == item["value"], acc["slots"]).otherwise(
            0
        )
        is_match = (item["is_right"] & (unmatched_count > 0)).cast("int")
        is_left = (~item["is_right"]).cast("int")
        return make_state(
            item["value"],
            unmatched_count + is_left - is_match,
            acc["shared"] + is_match,
        )

    merged = F.sort_array(F.concat(tag_side(left, False), tag_side(right, True)))
    initial_state = make_state(F.lit(None).cast("string"), F.lit(0), F.lit(0))
    return F.aggregate(merged, initial_state, update_state)["shared"]

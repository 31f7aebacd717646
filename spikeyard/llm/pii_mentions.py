"""Column expressions that extract candidate PII mentions and their context from a text."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    forall,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from spikeyard.llm.expressions import array_sum, bind, lower_ascii, running_sums

# Anything shorter cannot identify a person.
MIN_CHARS = 5
_CONTEXT_CHARS = 48


class SeedRule(NamedTuple):
    """A regex for one kind of identifier, and the validator that a match must pass."""

    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    checksum = array_sum(
        transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    )
    return when(
        length(_extract_digits(value)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


# The possessive quantifiers and lookbehinds do not change what matches. They keep matching linear
# and avoid stack overflows on very long runs of letters or digits.
SEED_RULES = {
    "email": SeedRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": SeedRule(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    "card": SeedRule(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": SeedRule(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
}
KINDS = tuple(SEED_RULES)
# Any token of 5+ characters with a digit or an at sign. Only context can classify it as PII.
_GENERIC_IDENTIFIER_RULE = SeedRule(
    r"(?<![\p{L}0-9@_.+/-])(?=[\p{L}_.+/-]*+[0-9@])[\p{L}0-9@_.+/-]{4,}[\p{L}0-9]",
    lambda value: lit(False),
)
# The published formats of widely used access keys.
_ACCESS_KEYS = (
    "AIza[A-Za-z0-9_-]{35}",
    "A[KS]IA[A-Z0-9]{16}",
    "gh[oprsu]_[A-Za-z0-9]{36,}",
    "glpat-[A-Za-z0-9_-]{20,}",
    "[rs]k_(?:live|test)_[A-Za-z0-9]{24,}",
    "xox[abprs]-[A-Za-z0-9-]{20,}",
)
# Matches a credential assignment in code or config, up to where its value starts.
_ASSIGNMENT = (
    r"""(?i)(?:(?:access|api)[ _-]?key|password|secret|token)["']?\s*[:=]\s*["']?\z"""
)
_MIN_SECRET_CHARS = 16


def _find_rule_matches(text: Column, kind: str | None, rule: SeedRule) -> Column:
    """Find a rule's leftmost matches. Offsets are running sums of the match and gap lengths."""

    def build_mentions(matches: Column, gaps: Column) -> Column:
        def to_mention(end: Column, i: Column) -> Column:
            value = get(matches, i)
            return struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
                when(rule.is_valid(value), lit(kind).cast("string")).alias("seed_kind"),
                right(get(gaps, i), lit(_CONTEXT_CHARS)).alias("before"),
                left(get(gaps, i + 1), lit(_CONTEXT_CHARS)).alias("after"),
            )

        lengths = transform(
            matches, lambda value, i: length(get(gaps, i)) + length(value)
        )
        return transform(running_sums(lengths), to_mention)

    def build_mentions_or_empty(matches: Column) -> Column:
        mentions = bind(
            split(text, rule.pattern), lambda gaps: build_mentions(matches, gaps)
        )
        return when(size(matches) > 0, mentions).otherwise(array())

    return bind(regexp_extract_all(text, lit(rule.pattern), 0), build_mentions_or_empty)


def extract_mentions(text: Column) -> Column:
    """Return an array of mentions: `start`, `end`, `value`, `seed_kind`, `before` and `after`.

    `before` and `after` hold the surrounding text. `seed_kind` is null unless the mention passes a
    seed rule. The array is null if the text has neither a digit nor an at sign. Offsets are in code
    points, and `end` is exclusive.
    """
    rules = {**SEED_RULES, None: _GENERIC_IDENTIFIER_RULE}
    mentions = concat(
        *(_find_rule_matches(text, kind, rule) for kind, rule in rules.items())
    )
    return when(text.rlike("[0-9@]"), mentions)


def is_secret(value: Column, before: Column) -> Column:
    """Check if a mention has an access key format or is a long value assigned to a credential."""
    is_assigned = before.rlike(_ASSIGNMENT) & (length(value) >= _MIN_SECRET_CHARS)
    return is_assigned | value.rlike(rf"\A(?:{'|'.join(_ACCESS_KEYS)})\z")


def context_patterns(before: Column, after: Column) -> Column:
    """Build a mention's lexical patterns: the previous word, previous two words and next word."""
    word = r"\p{L}++"
    separator = r"[^\p{L}\p{N}]{0,8}+"

    def extract_context(context: Column, pattern: str) -> Column:
        normalized = lower_ascii(regexp_replace(context, r"\s+", " "))
        return regexp_substr(normalized, lit(pattern))

    placeholder = lit("{}")
    return array_compact(
        array(
            concat(extract_context(before, rf"{word}{separator}\z"), placeholder),
            concat(
                extract_context(before, rf"{word}{separator}{word}{separator}\z"),
                placeholder,
            ),
            concat(placeholder, extract_context(after, rf"\A{separator}{word}")),
        )
    )

"""Finding personal data with built-in functions: patterns propose, validators confirm, nearby words set the score.

The patterns' repeats are possessive and begin only at the start of a run. They match what the plain forms match,
but in linear time and without the recursion that overflows Java's stack on a long run of digits.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    conv,
    isnotnull,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from cutline.llm.corpus import text_or_empty
from cutline.llm.spans import let, cumulative_aggregate

MIN_SCORE = 0.4
CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.3, 0.2
NEGATIVE_CONTEXT_WORDS = (
    "dummy",
    "example",
    "invoice",
    "isbn",
    "order",
    "sample",
    "serial",
    "version",
)


class Recognizer(NamedTuple):
    """A kind of personal data. A text without `marker`, or without a digit if that is None, is not searched."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    supporting_words: Sequence[str]
    marker: str | None = None


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    def worth(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return (
        aggregate(
            transform(split(reverse(digits), ""), worth), lit(0), lambda a, b: a + b
        )
        % 10
        == 0
    )


def passes_mod97(account: Column) -> Column:
    """The check of ISO 13616: the first four characters go to the end, and the letters count as 10 to 35."""

    def append(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return aggregate(split(rotated, ""), lit(0), append) == 1


def _is_card(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: F.length(digits).between(13, 19) & passes_luhn(digits),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    return let(
        translate(match, " ", ""),
        lambda account: F.length(account).between(15, 34) & passes_mod97(account),
    )


def _iban_pattern() -> str:
    """A listed country's number ends at its length, whatever follows. Any other runs on in groups of four."""
    listed = (
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    other = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return f"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{'|'.join(listed)}|{other})(?![A-Za-z0-9])"


# The countries of the IBAN registry (ISO 13616), by the length of their account numbers.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_PHONE_WORDS = ("call", "cell", "fax", "mobile", "phone", "tel", "telephone")
# These score high enough to be reported at the default threshold in any context.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        0.8,
        ("contact", "email", "mail", "write"),
        "@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda match: match.rlike(
            r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|\z))++\z"
        ),
        0.6,
        ("address", "client", "host", "ip", "server"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        _is_card,
        0.7,
        ("amex", "card", "credit", "debit", "mastercard", "visa"),
    ),
    Recognizer("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.6, _PHONE_WORDS, "+"),
)
# The last two are ordinary numbers unless a word nearby says otherwise.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban", _iban_pattern(), _is_iban, 0.8, ("account", "bank", "iban", "transfer")
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda match: ~match.rlike(r"\A(?:000|666|9)|-00-|-0000"),
        0.2,
        ("social security", "ssn"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        isnotnull,
        0.2,
        _PHONE_WORDS,
    ),
)
RECOGNIZERS = CORE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def _score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    reach = lit(CONTEXT_CHARACTERS)

    def adjusted(context: Column) -> Column:
        supported, doubted = (
            context.rlike(rf"(?i)\b(?:{'|'.join(words) or '(?!)'})\b").cast("int")
            for words in (recognizer.supporting_words, NEGATIVE_CONTEXT_WORDS)
        )
        return F.round(
            least(lit(1.0), recognizer.score + SUPPORT * supported - DOUBT * doubted), 2
        )

    return let(concat_ws(" ", right(before, reach), left(after, reach)), adjusted)


def _find_spans(text: Column, has_digit: Column, recognizer: Recognizer) -> Column:
    """The confirmed matches. Their offsets follow from their lengths and from those of the gaps between them."""

    def located(matches: Column, gaps: Column) -> Column:
        def span(ends: Column, match: Column, index: Column) -> Column:
            found = struct(
                lit(recognizer.kind).alias("kind"),
                (ends[index + 1] - F.length(match)).alias("start"),
                ends[index + 1].alias("end"),
                _score(recognizer, gaps[index], gaps[index + 1]).alias("score"),
            )
            return when(recognizer.is_valid(match), found)

        strides = transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        all_ends = let(
            strides,
            lambda numbers: cumulative_aggregate(
                numbers, lambda total, number: total + number
            ),
        )
        return let(
            all_ends,
            lambda ends: transform(
                matches, lambda match, index: span(ends, match, index)
            ),
        )

    def confirmed(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            let(split(text, recognizer.pattern), lambda gaps: located(matches, gaps)),
        )

    may_occur = (
        has_digit if recognizer.marker is None else text.contains(recognizer.marker)
    )
    proposed = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return coalesce(when(may_occur, let(proposed, confirmed)), array())


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Adds `personal_data`, the spans in the whole of `text` with their `score`, by recognizer and then by start.

    Matches of one kind are leftmost and do not overlap, and one that fails its validator is dropped without a second
    try. Context is the 40 characters on each side, as far as the neighbouring match of that kind: a supporting word
    adds 0.3, and a doubting one takes 0.2 away. Null and empty texts get an empty array. Every row stays, also
    repeated ones and those without an id, and a column named `personal_data` is replaced. Nothing is shuffled.
    An empty table stays empty. `spans.redact` masks what was found.
    """

    def all_kinds(text: Column) -> Column:
        return let(
            text.rlike("[0-9]"),
            lambda has_digit: concat(
                *(_find_spans(text, has_digit, r) for r in recognizers)
            ),
        )

    found = F.filter(
        let(text_or_empty(), all_kinds), lambda span: span["score"] >= min_score
    )
    return docs.withColumn("personal_data", found)

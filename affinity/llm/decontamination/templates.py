"""Normalize text into canonical templates, with typed placeholders (slots) for numbers, names and units."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    exists,
    lit,
    regexp_extract_all,
    replace,
    substring_index,
    when,
    xxhash64,
    zip_with,
)

NUMBER, NAME, UNIT = 1, 2, 3
"""Placeholder IDs. All other template elements are word hashes with the sign bit set, so they are negative."""

_LETTER = r"[\p{L}\p{M}]"
_CAPITALISED = r"\p{Lu}\p{M}*\p{Ll}"
_NUMERIC_LITERAL = r"\p{N}++(?:[.,]\p{N}++){0,8}"

# Matches one character of an unspaced script (kana, ideographs), a word, a number with separators, or a unit symbol.
_TOKEN = (
    rf"[\u3040-\u30FF\u3400-\u9FFF]|\p{{L}}{_LETTER}*+|{_NUMERIC_LITERAL}|[\p{{Sc}}%°]"
)

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, currency and proportion.
UNITS = """
    mm cm km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles
    mg kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph knots
    $ € £ ¥ cent cents dollar dollars euro euros yen rupee rupees
    % percent ° degree degrees
""".split()

# Common English sentence and question starters, which are not treated as names even when capitalised.
SENTENCE_STARTERS = """
    a after all an and answer are as assume at before but by calculate can compute determine did do does during each
    every find for from given he her his how if in is it its let my of on question she so solve suppose that the their
    then there these they this those to was we were what when where which while who whose why will with you your
""".split()

# Prefilter on the first three letters so that most words skip the full list of number words.
_NUMBER_START = "".join(
    f"[{''.join(sorted({word[i] for word in NUMBER_WORDS}))}]" for i in range(3)
)
_NUMBER_WORD = f"(?i:(?={_NUMBER_START})(?:{'|'.join(NUMBER_WORDS)}))(?!{_LETTER})"
_NAME_WORD = f"(?={_CAPITALISED})(?!(?i:{'|'.join(NUMBER_WORDS + UNITS + SENTENCE_STARTERS)})(?!{_LETTER})){_LETTER}++"
# Matches a multi-word name or number, such as "Mary Jane", "twenty-five" or "3 million".
_COMPOUND = f"{_NAME_WORD}(?:[ -]{_NAME_WORD}){{1,3}}|(?:{_NUMERIC_LITERAL}|{_NUMBER_WORD})(?:[ -]{_NUMBER_WORD}){{1,7}}"
# Matches a separator inside a compound. Starting with the separator makes the pattern fail fast on most characters.
_COMPOUND_SEPARATOR = (
    rf"[ -](?:(?=\p{{Lu}})(?<={_LETTER}.)(?={_NAME_WORD})(?<=\p{{Lu}}{_LETTER}{{1,40}}.)"
    rf"|(?={_NUMBER_WORD})(?<=(?i:\p{{N}}|(?<!{_LETTER})(?:{'|'.join(NUMBER_WORDS)})).))"
)


def tokenize_variants(text: Column | str) -> Column:
    """Tokenize text into one or two arrays of words, numbers and unit symbols, dropping punctuation and whitespace.

    The second array is present only for text with multi-word names or numbers, and keeps each of them as a single
    token containing spaces. Null text yields no tokens.
    """
    text = coalesce(text, lit(""))
    compound_tokens = regexp_extract_all(
        replace(text, lit("-"), lit(" ")), lit(f"{_COMPOUND}|{_TOKEN}"), 0
    )
    variants = array(
        regexp_extract_all(text, lit(_TOKEN), 0),
        when(text.rlike(_COMPOUND_SEPARATOR), compound_tokens),
    )
    return F.filter(
        variants,
        lambda tokens, i: (i == 0) | exists(tokens, lambda token: token.contains(" ")),
    )


def build_template(tokens: Column | str, values: Column | str) -> Column:
    """Map each token to a slot placeholder or to the hash of its lowercase form in ``values``.

    Capitalised words are treated as names. Tokens are classified independently, so a passage yields the same template
    regardless of the surrounding text.
    """

    def encode_token(token: Column, value: Column) -> Column:
        word_hash = xxhash64(value).bitwiseOR(-(2**63))
        ends_in_number = substring_index(value, " ", -1).isin(NUMBER_WORDS)
        return (
            when(
                value.isin(NUMBER_WORDS + UNITS),
                when(value.isin(UNITS), UNIT).otherwise(NUMBER),
            )
            .when(token.contains(" "), when(ends_in_number, NUMBER).otherwise(NAME))
            # Fast path: most tokens start with a lowercase ASCII letter and can skip the regex checks.
            .when(token.between("a", "{"), word_hash)
            .when(
                token.rlike(f"^{_CAPITALISED}") & ~value.isin(SENTENCE_STARTERS), NAME
            )
            .when(token.rlike(r"^\p{N}"), NUMBER)
            .otherwise(word_hash)
        )

    return zip_with(tokens, values, encode_token)


def is_slot(element: Column) -> Column:
    """Return whether a template element is a placeholder."""
    return element > 0

"""Column expressions for the dirty text columns of the catalog and learner tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words removed by the description tokenizer (compared in lower case).
STOP_WORDS = ("a", "an", "the", "and", "or", "of", "to", "in", "is", "for")

# A word is a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"

GENDERS = ("female", "male")
GENDER_CODES = {"female": 0, "male": 1, "unknown": 2}

MIN_BIRTH_YEAR = 1900
MAX_BIRTH_YEAR = 2025


_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_string_list(c: str | Column) -> Column:
    """Parse JSON list text into ``array<string>``; NULL for NULL, '' or broken JSON."""
    return strict_json(c, "array<string>")


def strict_json(c: str | Column, schema: str) -> Column:
    """Parse one JSON value; NULL when the text is not valid JSON from its first to its last character.

    Spark's parser stops after the first complete value. In an array that goes on behind the text, anything
    left over either breaks the array or becomes a second element. In an object it may not be a key.
    """
    listed = F.from_json(F.concat(F.lit("["), col_(c), F.lit("]")), "array<string>", _STRICT)
    whole = F.concat(F.lit('{"value":'), col_(c), F.lit(',"end":1}'))
    parsed = F.from_json(whole, f"struct<value: {schema}, end: int>", _STRICT)
    return F.when((parsed["end"] == 1) & (F.size(listed) == 1), parsed["value"])


def clean_labels(arr: Column) -> Column:
    """Trim and lower-case each element, drop NULL and empty ones (order kept)."""
    return F.filter(
        F.transform(arr, lambda x: F.lower(F.trim(x))),
        lambda x: x.isNotNull() & (F.length(x) > 0),
    )


def field_list(c: str | Column) -> Column:
    """Clean field names of a JSON list column; an empty array when unparsable."""
    return F.coalesce(clean_labels(json_string_list(c)), F.array().cast("array<string>"))


def normalized_gender(c: str | Column) -> Column:
    """'male' or 'female' after trimming and lower-casing, otherwise 'unknown'."""
    g = F.lower(F.trim(col_(c)))
    return F.when(g.isin(*GENDERS), g).otherwise(F.lit("unknown"))


def gender_code(c: str | Column) -> Column:
    """female 0, male 1, anything else (or missing) 2."""
    g = col_(c)
    return (
        F.when(g == "female", F.lit(0)).when(g == "male", F.lit(1)).otherwise(F.lit(2)).cast("bigint")
    )


def birth_year(c: str | Column) -> Column:
    """Whole-number year in [1900, 2025] after trimming blanks, else NULL."""
    t = F.trim(col_(c))
    year = F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))
    return F.when(year.between(MIN_BIRTH_YEAR, MAX_BIRTH_YEAR), year)


def id_number(c: str | Column, prefix: str) -> Column:
    """The integer after ``prefix`` in a prefixed id, NULL when there is none."""
    s = col_(c)
    rest = F.when(s.startswith(prefix), F.substring(s, len(prefix) + 1, 1 << 30))
    return F.when(rest.rlike(r"^[0-9]+$"), rest.try_cast("bigint"))


def prefixed(c: str | Column, prefix: str) -> Column:
    """Bring bare ids into a prefixed key space."""
    return F.concat(F.lit(prefix), col_(c))


def word_tokens(c: str | Column, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """Words of a text in order, case kept, stop words dropped; [] for NULL."""
    words = F.regexp_extract_all(F.coalesce(col_(c), F.lit("")), F.lit(WORD_PATTERN), 0)
    stops = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(words, lambda w: ~F.array_contains(stops, F.lower(w)))


def contains_ci(c: str | Column, term: str) -> Column:
    """Case-insensitive literal substring test; NULL never matches."""
    return F.coalesce(F.contains(F.lower(col_(c)), F.lower(F.lit(term))), F.lit(False))

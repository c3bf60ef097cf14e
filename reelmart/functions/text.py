"""Cleaning of titles, tags, identifiers and delimited lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property. Spark's default trim removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The catalog's placeholder for a movie without genres, and the warehouse value it maps to.
NO_GENRES = "(no genres listed)"
UNKNOWN_GENRE = "Unknown"

# The null marker used in the title dumps.
MISSING_MARKER = "\\N"


def strip(text: str | Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.trim(_to_column(text), F.lit(WHITE_SPACE))


def null_if_empty(text: str | Column) -> Column:
    """Replace empty strings with null, leaving other values unchanged."""
    return F.nullif(_to_column(text), F.lit(""))


def clean_dump_value(text: str) -> Column:
    """Replace a title dump field with null if it is empty or exactly matches the null marker."""
    return F.expr(f"if({text} IN ('', r'{MISSING_MARKER}'), NULL, {text})")


def primary_genre(genres: str) -> Column:
    """Return the first pipe-separated genre, or ``Unknown`` if the catalog lists none."""
    has_no_genres = F.expr(f"coalesce({genres}, '') IN ('', '{NO_GENRES}')")
    first_genre = null_if_empty(strip(f"substring_index({genres}, '|', 1)"))
    return F.when(has_no_genres, UNKNOWN_GENRE).otherwise(first_genre)


def extract_title_year(title: str) -> Column:
    """Extract the year from a title suffix such as ``(1995)``; null if anything follows it."""
    return F.expr(
        rf"try_cast(regexp_extract(right({title}, 6), r'\((\d\d\d\d)\)') AS bigint)"
    )


def format_title_key(number: str) -> Column:
    """Format a numeric title id as a title dump key: ``tt`` followed by at least seven digits."""
    return F.expr(f"if({number} IS NULL, NULL, format_string('tt%07d', {number}))")


def first_entry(entries: str) -> Column:
    """Return the trimmed first entry, split on commas if any, else pipes; null for blank input."""
    head = f"substring_index({entries}, if(contains({entries}, ','), ',', '|'), 1)"
    return F.when(strip(entries) != "", strip(head))


def distinct_entries(entries: str, placeholder: str) -> Column:
    """Split on commas or pipes, trim and deduplicate, dropping blanks and ``placeholder``."""
    parts = F.transform(F.expr(f"split(coalesce({entries}, ''), '[,|]')"), strip)
    return F.array_except(parts, F.lit(["", placeholder]))


def clean_tag(tag: str) -> Column:
    """Trim and lowercase a tag."""
    return F.lower(strip(tag))


def normalize_name(text: str) -> Column:
    """Normalize a name for matching: lowercase it and keep only letters and digits."""
    return F.expr(rf"regexp_replace(lower({text}), r'[^\p{{L}}\p{{Nd}}]+', '')")


def _to_column(text: str | Column) -> Column:
    return F.expr(text) if isinstance(text, str) else text

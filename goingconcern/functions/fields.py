"""Split delimited lines whose separator may differ from file to file.

Spark's CSV reader uses one separator per scan and silently repairs malformed quoting. Landed files
need per-file separators and strict quote validation, so these expressions are used instead.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CsvDialect:
    """CSV format options for a source.

    A file's separator is the first of ``separators`` to occur in its header. ``multi_line`` allows
    line breaks inside quotes, but an unbalanced quote then also corrupts the following lines.
    """

    separators: str = ",\t|"
    quote: str = '"'
    multi_line: bool = False


def _escape_regex(characters: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in characters)


def _quoted_field_pattern(dialect: CsvDialect) -> str:
    # Possessive quantifiers match in linear time and avoid stack overflows on long fields.
    return '"[^"]*+(?:""[^"]*+)*+"'.replace('"', _escape_regex(dialect.quote))


def _branch_on_separator(
    separator: Column, dialect: CsvDialect, build_expr: Callable[[str], Column]
) -> Column:
    """Build one branch per separator, so that every regex is a literal and is compiled once."""
    # A single escaped character lets the JVM use its non-regex fast path for splitting.
    patterns = {sep: sep if sep.isalnum() else f"\\{sep}" for sep in dialect.separators}
    return F.coalesce(
        *(
            F.when(separator == sep, build_expr(pattern))
            for sep, pattern in patterns.items()
        )
    )


def detect_separator(header: Column, dialect: CsvDialect = CsvDialect()) -> Column:
    """Return the first separator in the header, defaulting to the dialect's first separator."""
    fallback = F.lit(dialect.separators[0])
    return F.regexp_extract(
        F.concat(header, fallback), f"[{_escape_regex(dialect.separators)}]", 0
    )


def split_fields(
    line: Column, separator: Column, dialect: CsvDialect = CsvDialect()
) -> Column:
    """Split a line into fields, preserving quotes and ignoring separators inside them."""

    def split(sep: str) -> Column:
        field_pattern = F.lit(f"({_quoted_field_pattern(dialect)}|[^{sep}]*+){sep}")
        quote_aware_fields = F.regexp_extract_all(
            F.concat(line, separator), field_pattern
        )
        return F.when(line.contains(dialect.quote), quote_aware_fields).otherwise(
            F.split(line, sep)
        )

    return _branch_on_separator(separator, dialect, split)


def has_malformed_quotes(
    line: Column, separator: Column, dialect: CsvDialect = CsvDialect()
) -> Column:
    """Check whether any field starts with a quote but doesn't end with its closing quote."""

    def is_well_formed(sep: str) -> Column:
        field_pattern = f"(?:{_quoted_field_pattern(dialect)}|(?!{_escape_regex(dialect.quote)})[^{sep}]*+)"
        return line.rlike(rf"\A{field_pattern}(?:{sep}{field_pattern})*+\z")

    return line.contains(dialect.quote) & ~_branch_on_separator(
        separator, dialect, is_well_formed
    )


def unquote(field: Column, dialect: CsvDialect = CsvDialect()) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    quote = dialect.quote
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit(2 * quote), F.lit(quote)
    )
    return F.when(field.startswith(quote) & field.endswith(quote), unquoted).otherwise(
        field
    )

"""Text rules for customer names and contact emails."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_MAIL_SUFFIX = "@NOMAIL"

# Split point after every character that is neither a letter nor a digit.
_AFTER_NON_ALNUM = r"(?<=[^\p{L}\p{N}])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Upper-case each letter at the start or after a non-alphanumeric character.

    The text is cut after every non-alphanumeric character, the first code
    point of each piece is upper-cased (only where its upper case is one
    code point) and the rest left as is.  Spark's own
    ``initcap`` only starts words after white space, so ``o'neil`` would stay
    ``O'neil``.
    """
    pieces = F.split(_col(c), _AFTER_NON_ALNUM)

    def cap(p):
        first = F.substring(p, 1, 1)
        upper = F.upper(first)
        # One code point to one: a letter whose upper case is longer stays as it is.
        return F.concat(F.when(F.length(upper) == 1, upper).otherwise(first), F.substring(p, 2, 1 << 30))

    capped = F.transform(pieces, cap)
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(capped, "")
    )


def collapse_spaces(c: Column | str) -> Column:
    """Each run of white space becomes one space; nothing is trimmed."""
    return F.regexp_replace(_col(c), r"\s+", " ")


def clean_name(c: Column | str) -> Column:
    """Collapse white space, lower-case, then title-case, one code point to one.

    The dotted capital I is the one letter whose lower case is two code points.
    """
    return title_case(F.lower(F.translate(collapse_spaces(c), "\u0130", "i")))


def contact_email(email: Column | str, cleaned_name: Column | str) -> Column:
    """NULL stays NULL; an empty email becomes ``<cleaned name>@NOMAIL``; else lower case."""
    e = _col(email)
    return F.when(
        F.length(e) < 1, F.concat_ws("", _col(cleaned_name), F.lit(NO_MAIL_SUFFIX))
    ).otherwise(F.lower(e))

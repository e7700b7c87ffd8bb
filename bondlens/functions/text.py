"""Text rendering used by verdicts, reports and messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_model(mc_id: Column) -> Column:
    """Model text before the first ASCII '#'; the full-width '＃' is not a separator."""
    return F.substring_index(mc_id, "#", 1)


def one_decimal(x: Column) -> Column:
    """One decimal, half-even rounding, thousands separated by commas; 'null' for null."""
    return F.coalesce(F.format_number(x, 1), F.lit("null"))


def html_escape(text: Column) -> Column:
    """Escape the five HTML-special characters; '&' first so it is not escaped twice."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, escaped in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out

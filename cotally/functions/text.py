"""Column expressions for tokenizing text.

*Words* preserve case and punctuation and are used to compare corpora. *Tokens* are lowercased, keep
their order and may be empty; they are used to train vector models.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    rtrim,
    split,
    when,
)

# Word delimiters. Tokens are also split on the vertical tab.
WORD_SEPARATORS = " \t\n\r\f"
TOKEN_SEPARATORS = " \t\n\v\f\r"

_WORD_CHARACTER = f"[^{WORD_SEPARATORS}]"
_EDGE_CHARACTER = rf"[^{WORD_SEPARATORS}\p{{Punct}}]"


def words(text: Column | str) -> Column:
    """Extract maximal runs of non-separator characters, without normalization."""
    return regexp_extract_all(text, lit(f"{_WORD_CHARACTER}+"), 0)


def folded_words(text: Column | str) -> Column:
    """Extract lowercased words, stripping ASCII punctuation from both ends and dropping punctuation-only words."""
    pattern = f"{_EDGE_CHARACTER}(?:{_WORD_CHARACTER}*{_EDGE_CHARACTER})?"
    return regexp_extract_all(lower(text), lit(pattern), 0)


def tokens(text: Column | str) -> Column:
    """Lowercase the text and split on each separator character, matching Spark ML's ``Tokenizer``.

    Leading and interior empty tokens are kept; trailing ones are dropped. Empty text yields one empty token.
    """
    trimmed = rtrim(text, lit(TOKEN_SEPARATORS))
    has_only_separators = (octet_length(text) > 0) & (trimmed == "")
    return when(has_only_separators, array()).otherwise(
        split(lower(trimmed), f"[{TOKEN_SEPARATORS}]")
    )


def hashtags(text: Column | str) -> Column:
    """Extract distinct lowercased hashtags: ``#`` followed by letters, digits or underscores."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"#[\p{L}\p{Nd}_]+"), 0))

"""License detection by sentence matching (German, Manabe and Inoue, 2010), in one pass without a shuffle.

Each text is split into sentences, and those without a legal keyword are filtered out. The rest are normalized and
mapped to the ID of a known license sentence, or to ``Unknown``. Ordered rules then match sequences of consecutive
IDs. A license text with a clause added, removed or reordered matches no rule, so it is not mistaken for the
original.
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rpad,
    size,
    split,
    transform,
    trim,
    when,
)

from cotally.llm.license_catalogue import (
    COMMON_LICENSES,
    LICENSE_CATEGORIES,
    LicenseCatalogue,
    LicenseRule,
)

# Comment and blockquote markers at the start of a line.
_COMMENT_PREFIX = r"(?m)^[ \t#*/;%>!-]+"
# Split at end punctuation or colons (except after some abbreviations and labels), at blank lines and around SPDX tags.
_SENTENCE_END = r"(?i)[.!?:](?<!\bv\.|\bver\.|\binc\.|\bltd\.|identifier:|licen[cs]e:)[\"')]?\s|\n\r?\n"
_SPDX_TAG = r"(?i)spdx-license-identifier:[^\n]*"


def scan_licenses(
    docs_df: DataFrame,
    catalogue: LicenseCatalogue = COMMON_LICENSES,
    text_column: str = "text",
) -> DataFrame:
    """Detect licenses, adding or replacing ``sentence_ids``, ``licenses`` and ``terms`` and keeping other columns.

    ``sentence_ids`` lists the legal sentences in text order, and ``licenses`` lists distinct licenses in order of
    appearance. ``terms`` is the most restrictive of their ``LICENSE_CATEGORIES``, except that ``reserved`` applies
    only if no license is granted. It is ``unknown`` if the legal sentences match no rule, and ``none`` if there are
    no legal sentences, as in null or empty texts. Texts are never truncated. The result has one row per input row,
    so empty input produces an empty result.
    """
    keyword_pattern = _build_stem_pattern(catalogue.keywords)
    cleaned_text = regexp_replace(
        regexp_replace(text_column, _COMMENT_PREFIX, ""), _SPDX_TAG, "\n\n$0\n\n"
    )
    legal_sentences = F.filter(
        split(cleaned_text, _SENTENCE_END),
        lambda sentence: sentence.rlike(keyword_pattern),
    )
    matched_ids = transform(
        transform(legal_sentences, _normalize_sentence),
        lambda sentence: _identify_sentence(sentence, catalogue),
    )
    sentence_ids = when(col(text_column).rlike(keyword_pattern), matched_ids).otherwise(
        array()
    )

    # Sentences are encoded as "<SentenceId-version>"; each rule replaces its matches with "[license category]".
    sequence = concat(lit("<"), array_join("sentence_ids", "><"), lit(">"))
    rule_output = when(
        size("sentence_ids") > 0, reduce(_apply_rule, catalogue.rules, sequence)
    ).otherwise("")
    category = when(size("sentence_ids") == 0, "none")
    for name in [*reversed(LICENSE_CATEGORIES[:-1]), LICENSE_CATEGORIES[-1]]:
        category = category.when(col("licenses").contains(f" {name}]"), name)
    license_names = array_distinct(regexp_extract_all("licenses", lit(r"\[(\S+) "), 1))
    scanned_df = docs_df.withColumn("sentence_ids", sentence_ids).withColumn(
        "licenses", rule_output
    )
    return scanned_df.withColumns(
        {"licenses": license_names, "terms": category.otherwise("unknown")}
    )


def _build_stem_pattern(stems: list[str]) -> str:
    """Build a regex for words starting with any stem. A three-character lookahead rejects most positions early."""
    lookahead = "".join(
        f"[{re.escape(''.join(sorted(set(chars))))}]"
        for chars in zip(*(stem[:3] for stem in stems))
    )
    alternation = "|".join(r"\s+".join(map(re.escape, stem.split())) for stem in stems)
    return f"(?i)(?={lookahead})(?<![a-z])(?:{alternation})"


def _normalize_sentence(sentence: Column) -> Column:
    cleaned = regexp_replace(lower(sentence), r"(?<!\d)\.|\.(?!\d)|(?<!\d)\+", " ")
    return replace(
        trim(regexp_replace(cleaned, r"[^\p{L}\d.+]+", " ")),
        lit("licenc"),
        lit("licens"),
    )


def _identify_sentence(sentence: Column, catalogue: LicenseCatalogue) -> Column:
    """Return the sentence ID, with the version appended if the sentence starts a rule for a versioned license."""
    versioned_ids = {
        rule.sentences.split()[0] for rule in catalogue.rules if "{}" in rule.license
    }
    match_exprs = (
        when(
            sentence.rlike(pattern),
            (
                concat(lit(name), _extract_version(sentence, pattern))
                if name in versioned_ids
                else name
            ),
        )
        for name, pattern in catalogue.sentences.items()
    )
    return coalesce(*match_exprs, lit("Unknown"))


def _extract_version(sentence: Column, pattern: str) -> Column:
    """Extract the version number that directly follows ``pattern`` or a subsequent "version" keyword.

    Return a suffix such as ``-2.0`` or ``-2.0-or-later``, or an empty string if there is no version.
    """
    version = regexp_extract(
        sentence,
        rf"(?:{pattern})(?: ?v? ?|.{{0,120}}?\b(?:version|ver|v) ?)(\d(?:\.\d)?)\b",
        1,
    )
    or_later_suffix = when(
        sentence.rlike(r"\b(?:or|any) later\b|\d\+"), "-or-later"
    ).otherwise("")
    return when(
        version != "", concat(lit("-"), rpad(version, 3, ".0"), or_later_suffix)
    ).otherwise("")


def _apply_rule(sequence: Column, rule: LicenseRule) -> Column:
    first_id, *remaining_ids = rule.sentences.split()
    tail_pattern = "".join(
        f"(?:<{name.rstrip('?')}(?:-[^>]*)?>){'?' * name.endswith('?')}"
        for name in remaining_ids
    )
    return regexp_replace(
        sequence,
        f"<{first_id}(-[^>]*|)>{tail_pattern}",
        f"[{rule.license.format('$1')} {rule.terms}]",
    )

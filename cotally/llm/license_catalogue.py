"""Default license sentence patterns and matching rules for :mod:`.licenses`.

Patterns follow the wording of the public license texts and their standard notices, normalized to lowercase with
punctuation replaced by single spaces, except for decimal points. Licenses use SPDX identifiers where available.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public-domain",
    "permissive",
    "share-alike",
    "no-derivatives",
    "non-commercial",
    "reserved",
)


class LicenseRule(NamedTuple):
    """A license, its category and the ordered sentence IDs that identify it; ``?`` marks an optional sentence.

    ``{}`` in the name is a placeholder for the version in the first sentence, such as ``-2.0`` or ``-3.0-or-later``.
    """

    license: str
    terms: str
    sentences: str


class LicenseCatalogue(NamedTuple):
    """Keyword stems for prefiltering sentences, regex patterns keyed by sentence ID, and matching rules.

    The first matching pattern determines a sentence's ID. Earlier rules take precedence and consume their matches.
    """

    keywords: Sequence[str]
    sentences: Mapping[str, str]
    rules: Sequence[LicenseRule]


_KEYWORDS = (
    *(
        "licen",
        "unlicen",
        "copyright",
        "rights",
        "permission",
        "redistribut",
        "warrant",
        "liab",
        "software",
    ),
    *(
        "public domain",
        "creative commons",
        "cc by",
        "cc-by",
        "cc0",
        "gpl",
        "lgpl",
        "agpl",
        "advertising",
        "notice",
    ),
    *("rechte", "droits", "derechos"),
)

# Phrases before a license name that distinguish a grant from a mere mention.
_GRANT_PREFIX_PATTERN = r"(?:\bunder|\bsubject to|\bgoverned by|\blicense|\bidentifier)(?: the| an?| terms| and| conditions| of){0,6} "

_GNU_LICENSES = {
    "AGPL": "(?:gnu )?(?:affero general public license|agpl)",
    "LGPL": "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
    "GPL": "(?:gnu )?(?:general public license|gpl)",
    "GFDL": "(?:gnu )?(?:free documentation license|g?fdl)",
}

# Creative Commons variants, most specific first.
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = " (?:nd|no ?deriv[a-z]*)"
_CREATIVE_COMMONS_LICENSES = {
    "CC-BY-NC-ND": (_NC + _ND, "non-commercial"),
    "CC-BY-NC-SA": (_NC + _SA, "non-commercial"),
    "CC-BY-NC": (_NC, "non-commercial"),
    "CC-BY-ND": (_ND, "no-derivatives"),
    "CC-BY-SA": (_SA, "share-alike"),
    "CC-BY": ("", "permissive"),
}

# Licenses that a single sentence can grant by name, mapped to (name pattern, category).
_NAMED_LICENSES = {
    **{
        f"{name}{{}}": (pattern, "share-alike")
        for name, pattern in _GNU_LICENSES.items()
    },
    **{
        f"{name}{{}}": (
            f"(?:creative commons cc|creative commons|cc) (?:by|attribution){conditions}",
            category,
        )
        for name, (conditions, category) in _CREATIVE_COMMONS_LICENSES.items()
    },
    "CC0{}": ("(?:creative commons )?(?:cc0|cc zero)", "public-domain"),
    "Unlicense": ("unlicense", "public-domain"),
    "Apache{}": ("apache", "permissive"),
    "MIT": ("mit", "permissive"),
    "ISC": ("isc", "permissive"),
    "Zlib": ("zlib", "permissive"),
    "BSL{}": ("(?:boost software license|bsl)", "permissive"),
    "BSD-3-Clause": (
        "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
        "permissive",
    ),
    "BSD-2-Clause": ("(?:bsd 2 clause|2 clause bsd|simplified bsd)", "permissive"),
    "BSD": ("bsd", "permissive"),
    "MPL{}": ("(?:mozilla public license|mpl)", "share-alike"),
    "EPL{}": ("(?:eclipse public license|epl)", "share-alike"),
    "ODbL{}": ("(?:open database license|odbl)", "share-alike"),
}


def _get_grant_sentence_id(name: str) -> str:
    return f"Under{name.format('').replace('-', '')}"


_SENTENCE_PATTERNS = {
    "Denial": r"\b(?:not|never|no longer|n t)(?: be| been)? (?:licensed|released|distributed|available|covered) under",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MitNotice": "the above copyright notice and this permission notice .{0,40}shall be included in all copies",
    "GoodNotEvil": "the software shall be used for good not evil",
    "IscGrant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without "
    "fee is hereby granted provided that",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions? of source code must retain the (?:above )?copyright notice",
    "BsdBinary": "redistributions? in binary form must reproduce the (?:above )?copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software must display",
    "BsdCredit": "this product includes software developed by",
    "BsdEndorsement": "be used to endorse or promote products derived from this software without",
    "ZlibGrant": "permission is granted to anyone to use this software for any purpose including commercial",
    "ZlibOrigin": "the origin of this software must not be misrepresented",
    "UnlicenseGrant": "this is free and unencumbered software released into the public domain",
    "ApacheDisclaimer": "distributed under the license is distributed on an as is basis",
    "ApacheCopy": "you may obtain a copy of the license at",
    "ApacheSee": "see the license for the specific language governing permissions",
    "GnuDisclaimer": "distributed in the hope that it will be useful but without any warranty",
    "GnuSee": "see the gnu .{0,40}license for more details",
    "GnuCopy": "you should have received a copy of the gnu",
    "AsIs": "software is provided .{0,80}as is",
    "NoLiability": r"in no event (?:shall|will) .{0,80}\bliable",
    **{
        _get_grant_sentence_id(name): rf"{_GRANT_PREFIX_PATTERN}{pattern}(?=v?\d|\b)"
        for name, (pattern, _) in _NAMED_LICENSES.items()
    },
    "PublicDomain": r"\b(?:released into|dedicated to|placed in(?:to)?|this [a-z]+ is in) the public domain",
    "RightsReserved": "all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados",
    "Copyright": r"\bcopyright (?:c )?\d{4}",
}

_RULES = (
    LicenseRule(
        "JSON", "permissive", "MitGrant MitNotice GoodNotEvil AsIs NoLiability?"
    ),
    LicenseRule("MIT", "permissive", "MitGrant MitNotice AsIs NoLiability?"),
    LicenseRule("ISC", "permissive", "IscGrant AsIs NoLiability?"),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdAdvertising BsdCredit? BsdEndorsement AsIs",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdEndorsement AsIs NoLiability?",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary AsIs NoLiability?"
    ),
    LicenseRule("Zlib", "permissive", "AsIs NoLiability ZlibGrant ZlibOrigin"),
    LicenseRule("Unlicense", "public-domain", "UnlicenseGrant"),
    LicenseRule(
        "Apache{}", "permissive", "UnderApache ApacheCopy? ApacheDisclaimer ApacheSee?"
    ),
    *(
        LicenseRule(
            f"{name}{{}}", "share-alike", f"Under{name} GnuDisclaimer GnuSee? GnuCopy?"
        )
        for name in _GNU_LICENSES
    ),
    *(
        LicenseRule(name, category, _get_grant_sentence_id(name))
        for name, (_, category) in _NAMED_LICENSES.items()
    ),
    LicenseRule("Public-Domain", "public-domain", "PublicDomain"),
    LicenseRule("All-Rights-Reserved", "reserved", "RightsReserved"),
)

COMMON_LICENSES = LicenseCatalogue(_KEYWORDS, _SENTENCE_PATTERNS, _RULES)

"""Licence sentence patterns, and the rules that map sentence sequences to licences.

Patterns are matched against normalised sentences: lower case, American spelling, and all
punctuation replaced by single spaces, except the dot in a version number. A "+" after a version is
expanded to "or later". Licences are named by their SPDX identifiers.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import product

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, PROPRIETARY = CATEGORIES


@dataclass(frozen=True)
class Rule:
    """Map a sequence of consecutive sentence IDs (``sentences``) to a ``license``.

    ``...`` is a wildcard for any number of sentences. A rule with an empty licence consumes its
    sentences without reporting a match.
    """

    license: str
    category: str
    sentences: str


@dataclass(frozen=True)
class Rulebook:
    """Patterns and rules for licence detection.

    ``sentences`` and ``rules`` are evaluated in order, so more specific entries must come first.

    To skip ordinary prose, texts are prefiltered by ``text_keywords`` and sentences by
    ``sentence_keywords``. Anything a rule or sentence pattern matches must contain such a keyword.

    A sentence may also grant licences listed in ``names``, in which case it gets an
    ``Under:<licence>`` ID for each. A name only matches if it follows the ``offer`` pattern with
    nothing in between but filler words (``glue``) and other licence names.
    """

    text_keywords: str
    sentence_keywords: str
    sentences: dict[str, str]
    rules: tuple[Rule, ...]
    names: dict[str, str] = field(default_factory=dict)
    offer: str = ""
    glue: str = ""


_TEXT_KEYWORDS = "licen|right|permi|domain|under|terms|governed"
_SENTENCE_KEYWORDS = f"{_TEXT_KEYWORDS}|copy|software|obtain|warranty|liable|as is"

# The opening or most distinctive words of each sentence in the standard licence texts.
_CLAUSE_PATTERNS = {
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "the above copyright notice and this permission notice .{0,40}shall be included",
    "IscGrant": "permission to use copy modify and (or )?distribute .{0,90} granted provided that",
    "ZeroGrant": "permission to use copy modify and (or )?distribute .{0,90} is hereby granted$",
    "BsdGrant": "redistribution and use in source and binary forms .{0,60}are permitted",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "ZlibGrant": "permission is granted to anyone to use this software for any purpose",
    "ZlibOrigin": "the origin of this software must not be misrepresented",
    "Unencumbered": "this is free and unencumbered software released into the public domain",
    "AnyoneIsFree": "anyone is free to copy modify publish use compile sell or distribute",
    "ApacheCompliance": "^you may not use this file except in compliance with the license",
    "WhereToObtain": "you (may|can) obtain (a copy|one)|you should have received a copy of the",
    "SeeLicense": "see the .{0,40}license for (the specific language|more details)",
    "NoWarranty": "(provided|distributed) .{0,70}as is|without any warranty",
    "NoLiability": "in no event (shall|will) .{0,80}liable",
    "EndOfTerms": "^end of terms and conditions",
    "HowToApply": "how to apply these terms to your new",
    "EmployerAdvice": "get your employer .{0,90}to sign a copyright disclaimer",
    "ExamplesAdvice": "if your document contains nontrivial examples of program code",
}
_TITLES = {
    "AGPL-3.0-only": "affero general public license version 3 19 november 2007",
    "LGPL-3.0-only": "lesser general public license version 3 29 june 2007",
    "LGPL-2.1-only": "lesser general public license version 2.1 february 1999",
    "LGPL-2.0-only": "library general public license version 2 june 1991",
    "GPL-3.0-only": "general public license version 3 29 june 2007",
    "GPL-2.0-only": "general public license version 2 june 1991",
    "GPL-1.0-only": "general public license version 1 february 1989",
}
_DOCUMENTATION_TITLES = {
    "GFDL-1.3-only": "free documentation license version 1.3 3 november 2008",
    "GFDL-1.2-only": "free documentation license version 1.2 november 2002",
}
_GNU_TITLES = _TITLES | _DOCUMENTATION_TITLES
_FULL_TEXT_RULES = (
    # Licences mentioned in a licence's own terms or sample notice are not grants.
    Rule("", COPYLEFT, "HowToApply ... EmployerAdvice"),
    *(
        Rule(n, COPYLEFT, f"Title:{n} ... EndOfTerms")
        for n in _TITLES
        if n != "LGPL-3.0-only"
    ),
    *(
        Rule(name, COPYLEFT, f"Title:{name} ... ExamplesAdvice")
        for name in _DOCUMENTATION_TITLES
    ),
    *(Rule(name, COPYLEFT, f"Title:{name}") for name in _GNU_TITLES),
    Rule(
        "BSD-4-Clause",
        PERMISSIVE,
        "BsdGrant BsdSource BsdBinary BsdAdvertising BsdEndorsement",
    ),
    Rule("BSD-3-Clause", PERMISSIVE, "BsdGrant BsdSource BsdBinary BsdEndorsement"),
    Rule("BSD-2-Clause", PERMISSIVE, "BsdGrant BsdSource BsdBinary"),
    Rule("MIT", PERMISSIVE, "MitGrant MitNotice"),
    Rule("MIT-0", PERMISSIVE, "MitGrant NoWarranty"),
    Rule("ISC", PERMISSIVE, "IscGrant"),
    Rule("0BSD", PERMISSIVE, "ZeroGrant NoWarranty"),
    Rule("Zlib", PERMISSIVE, "ZlibGrant ZlibOrigin"),
    Rule("Unlicense", PUBLIC_DOMAIN, "Unencumbered AnyoneIsFree"),
)

_GRANT_PATTERN = "(licensed|released|distributed|published|available|provided|modify (it|this document)) under"
_NEGATION_PATTERN = "not|never|no longer|isn t"
_SUBJECT_TO_PATTERN = "subject to( the terms of|(?= the( [^ ]+){1,4} license))"
_OFFER_PATTERN = (
    rf"{_GRANT_PATTERN}|{_SUBJECT_TO_PATTERN}|governed by|license identifier|^license"
)
_FILLER_WORDS_PATTERN = (
    "the|an?|terms|conditions|of|either|both|and|or|at your option|under|licenses?|gnu"
    "|international|unported|universal|with( [^ ]+){1,2} (exception( [0-9.]+)?|note)"
)
_VERSION_PATTERN = "( license)? ?(version |v ?)?"
_PUBLISHER_PATTERN = (
    "( [al]?gpl| gfdl)?( as published by the free software foundation)?( either)?"
)


def _named_licenses() -> list[tuple[str, str, str]]:
    """Return (licence, category, name pattern) tuples for matching one-sentence notices."""
    licenses = []
    gnu_families = {
        "AGPL": ("(affero general public license|agpl)", ["3"]),
        "LGPL": ("((lesser|library) general public license|lgpl)", ["3", "2.1", "2"]),
        "GPL": ("(general public license|gpl)", ["3", "2", "1"]),
        "GFDL": ("(free documentation license|gfdl)", ["1.3", "1.2", "1.1"]),
    }
    for family, (name, versions) in gnu_families.items():
        for version in versions:
            number = rf"{version}(\.0)?"
            pattern = f"({name}{_PUBLISHER_PATTERN}{_VERSION_PATTERN}{number}|version {number} of the gnu {name})"
            or_later_pattern = f"{pattern}( of the license)? or( at your option)?( any)? later( version)?"
            licenses.append(
                (f"{family}-{float(version)}-or-later", COPYLEFT, or_later_pattern)
            )
            licenses.append(
                (f"{family}-{float(version)}-only", COPYLEFT, f"{pattern}( only)?")
            )
        licenses.append((family, COPYLEFT, name))

    cc_terms = {
        "BY": "(by|attribution)",
        "NC": "(nc|non ?commercial)",
        "ND": "(nd|no ?deriv[a-z]*( works)?)",
        "SA": "(sa|share ?alike)",
    }
    cc_categories = {
        "BY-NC-ND": RESTRICTED,
        "BY-NC-SA": RESTRICTED,
        "BY-NC": RESTRICTED,
        "BY-ND": RESTRICTED,
        "BY-SA": COPYLEFT,
        "BY": PERMISSIVE,
    }
    for (variant, category), version in product(
        cc_categories.items(), ["-4.0", "-3.0", "-2.0", ""]
    ):
        terms_pattern = " ".join(
            cc_terms.get(part, part) for part in f"{variant}{version}".split("-")
        )
        licenses.append(
            (
                f"CC-{variant}{version}",
                category,
                f"(cc|creative commons) ?{terms_pattern}",
            )
        )

    return [
        *licenses,
        ("CC0-1.0", PUBLIC_DOMAIN, "(cc ?0|creative commons zero)( 1.0)?"),
        ("Apache-2.0", PERMISSIVE, f"apache( software)?{_VERSION_PATTERN}2(.0)?"),
        ("Apache-1.1", PERMISSIVE, f"apache( software)?{_VERSION_PATTERN}1.1"),
        ("Artistic-2.0", PERMISSIVE, f"artistic{_VERSION_PATTERN}2(.0)?"),
        ("BSL-1.0", PERMISSIVE, f"(boost software|bsl){_VERSION_PATTERN}1(.0)?"),
        ("MPL-2.0", COPYLEFT, f"(mozilla public|mpl){_VERSION_PATTERN}2(.0)?"),
        ("MPL-1.1", COPYLEFT, f"(mozilla public|mpl){_VERSION_PATTERN}1.1"),
        ("EPL-2.0", COPYLEFT, f"(eclipse public|epl){_VERSION_PATTERN}2(.0)?"),
        ("EPL-1.0", COPYLEFT, f"(eclipse public|epl){_VERSION_PATTERN}1(.0)?"),
        (
            "ODbL-1.0",
            COPYLEFT,
            f"(open database license|odbl)({_VERSION_PATTERN}1(.0)?)?",
        ),
        ("BUSL-1.1", RESTRICTED, f"(business source|busl){_VERSION_PATTERN}1.1"),
        ("BSD-4-Clause", PERMISSIVE, "(bsd 4 clause|(4 clause|original) bsd)"),
        ("BSD-3-Clause", PERMISSIVE, "(bsd 3 clause|(3 clause|new|modified) bsd)"),
        ("BSD-2-Clause", PERMISSIVE, "(bsd 2 clause|(2 clause|simplified) bsd)"),
        ("0BSD", PERMISSIVE, "(0bsd|zero clause bsd)"),
        ("MIT-0", PERMISSIVE, "mit (0|no attribution)"),
        ("MIT", PERMISSIVE, "mit"),
        ("Zlib", PERMISSIVE, "zlib"),
        ("ISC", PERMISSIVE, "isc"),
        ("Unlicense", PUBLIC_DOMAIN, "unlicense"),
    ]


def standard_rulebook() -> Rulebook:
    licenses = _named_licenses()
    sentences = {
        "Denial": rf"\b({_NEGATION_PATTERN}) (be |been )?{_GRANT_PATTERN}",
        **{f"Title:{name}": f"^gnu {title}" for name, title in _GNU_TITLES.items()},
        **_CLAUSE_PATTERNS,
        "PublicDomain": "(released into|placed in|dedicated to|work is in) the public domain",
        "AllRightsReserved": "all rights reserved",
        "Copyright": r"^copyright (c |\d{4})",
    }
    rules = (
        *_FULL_TEXT_RULES,
        *(Rule(name, category, f"Under:{name}") for name, category, _ in licenses),
        Rule("Public-Domain", PUBLIC_DOMAIN, "PublicDomain"),
        Rule("All-Rights-Reserved", PROPRIETARY, "AllRightsReserved"),
    )
    name_patterns = {name: pattern for name, _, pattern in licenses}
    offer_pattern = rf"(?<!\b({_NEGATION_PATTERN}) (be |been )?)\b({_OFFER_PATTERN})"
    return Rulebook(
        _TEXT_KEYWORDS,
        _SENTENCE_KEYWORDS,
        sentences,
        rules,
        name_patterns,
        offer_pattern,
        _FILLER_WORDS_PATTERN,
    )

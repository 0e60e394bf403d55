"""Sentence patterns for licence notices, and rules that map sequences of sentences to licences.

Patterns are matched against normalised sentences: lowercased, with each run of characters other than letters,
digits and ``+`` replaced by one space, and "licence" spelt "license". "Version 2.0" becomes ``version 2 0``.
Licences are named by their SPDX identifiers, omitting the version if the notice does not specify one.
"""

from typing import NamedTuple

PROPRIETARY = "proprietary"
RESTRICTED = "restricted"
UNKNOWN = "unknown"
COPYLEFT = "copyleft"
PERMISSIVE = "permissive"
PUBLIC_DOMAIN = "public-domain"
# Ordered from most to least restrictive. Proprietary is last because any accompanying licence grants some rights.
CATEGORIES = (RESTRICTED, UNKNOWN, COPYLEFT, PERMISSIVE, PUBLIC_DOMAIN, PROPRIETARY)
# Fallback sentence ID for a licence grant, used only if the sentence matches no other pattern.
UNKNOWN_GRANT = "unknown-grant"


class LicenseRule(NamedTuple):
    """A licence, its category, and the sentence IDs that must appear consecutively to match it."""

    license: str
    category: str
    sentences: tuple[str, ...]


# Pre-filter: every known sentence contains one of these keywords, so other sentences can be skipped.
KEYWORDS = (
    "licen",
    "right",
    "distribut",
    "permission",
    "software",
    "domain",
    "under",
    "derived",
)

# Match a licence grant phrase and the few words between it and the licence name.
_LICENSED = r"(?:licensed|licenses this \S+)(?: to you)?"
_OFFERED = r"(?:released|distributed|published|available|provided|offered|modify it)"
_GRANTED = (
    rf"(?<!not )(?:(?:{_LICENSED}|{_OFFERED}) under"
    r"|(?:subject to|governed by)(?=(?: \S+){1,12} license)|license identifier|^license) (?:\S+ ){0,12}?"
)
# Match "under", unless it only refers to a previously named licence.
_UNDER_OTHER_LICENSE = r"under (?!(?:the terms (?:and conditions )?of )?(?:the|this|that|such|the same) license\b)"
_VERSION = r"(?: license)?(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
_OR_LATER = r"(?: 0)?(?:\+|(?: of the license)? or(?: at your option)?(?: any)? later)"

# Name pattern and versions for each GNU licence family.
_GNU_LICENSES = {
    "AGPL": (r"(?:affero general public|agpl)", ("3.0",)),
    "LGPL": (r"(?:(?:lesser|library) general public|lgpl)", ("2.1", "2.0", "3.0")),
    "GPL": (r"(?:(?<!affero |lesser |library )general public|gpl)", ("2.0", "3.0")),
    "GFDL": (r"(?:free documentation|gfdl)", ("1.2", "1.3")),
}
# Patterns for Creative Commons licence terms, and the category of each combination of terms.
_CC_TERMS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s?)",
}
_CC_CATEGORIES = {
    "BY-NC-ND": RESTRICTED,
    "BY-NC-SA": RESTRICTED,
    "BY-NC": RESTRICTED,
    "BY-ND": RESTRICTED,
    "BY-SA": COPYLEFT,
    "BY": PERMISSIVE,
}


def _build_version_pattern(version: str) -> str:
    major, minor = version.split(".")
    minor_pattern = " 0|(?! [1-9])" if minor == "0" else f" {minor}"
    return rf"{_VERSION}{major}(?:{minor_pattern})\b"


def _build_gnu_patterns() -> dict[str, tuple[str, str]]:
    patterns = {}
    for family, (name_pattern, versions) in _GNU_LICENSES.items():
        for version in versions:
            patterns[f"{family}-{version}-or-later"] = (
                COPYLEFT,
                f"{name_pattern}{_build_version_pattern(version)}{_OR_LATER}",
            )
            patterns[f"{family}-{version}"] = (
                COPYLEFT,
                f"{name_pattern}{_build_version_pattern(version)}(?!{_OR_LATER})",
            )
        patterns[family] = (
            COPYLEFT,
            rf"{name_pattern}\b(?!{'|'.join(map(_build_version_pattern, versions))})",
        )
    return patterns


def _build_cc_patterns() -> dict[str, tuple[str, str]]:
    patterns = {}
    any_term_pattern = "|".join(_CC_TERMS.values())
    for terms, category in _CC_CATEGORIES.items():
        name_pattern = "(?:cc|creative commons) " + " ".join(
            _CC_TERMS[term] for term in terms.split("-")
        )
        patterns |= {
            f"CC-{terms}-{version}": (
                category,
                name_pattern + _build_version_pattern(version),
            )
            for version in ("3.0", "4.0")
        }
        patterns[f"CC-{terms}"] = (
            category,
            rf"{name_pattern}\b(?! (?:{any_term_pattern})\b|{_VERSION}[34]\b)",
        )
    return patterns


# Category and name pattern for each licence that a single sentence can grant by name.
LICENSE_NAME_PATTERNS = {
    **_build_gnu_patterns(),
    **_build_cc_patterns(),
    "BUSL-1.1": (RESTRICTED, r"(?:business source license|busl)\b"),
    "Elastic-2.0": (RESTRICTED, "elastic" + _build_version_pattern("2.0")),
    "SSPL-1.0": (RESTRICTED, r"(?:server side public license|sspl)\b"),
    "CDDL-1.0": (
        COPYLEFT,
        "(?:common development and distribution|cddl)" + _build_version_pattern("1.0"),
    ),
    "EUPL-1.2": (
        COPYLEFT,
        "(?:european union public|eupl)" + _build_version_pattern("1.2"),
    ),
    "ODbL-1.0": (COPYLEFT, r"(?:open database license|odbl)\b"),
    "OFL-1.1": (COPYLEFT, "(?:open font|ofl)" + _build_version_pattern("1.1")),
    "MPL-1.1": (COPYLEFT, "(?:mozilla public|mpl)" + _build_version_pattern("1.1")),
    "MPL-2.0": (COPYLEFT, "(?:mozilla public|mpl)" + _build_version_pattern("2.0")),
    "EPL-1.0": (COPYLEFT, "(?:eclipse public|epl)" + _build_version_pattern("1.0")),
    "EPL-2.0": (COPYLEFT, "(?:eclipse public|epl)" + _build_version_pattern("2.0")),
    "Apache-2.0": (PERMISSIVE, "apache(?: software)?" + _build_version_pattern("2.0")),
    "Artistic-2.0": (PERMISSIVE, "artistic" + _build_version_pattern("2.0")),
    "0BSD": (PERMISSIVE, r"(?:0bsd|bsd zero clause|zero clause bsd)\b"),
    "BSD": (
        PERMISSIVE,
        r"(?<=under |identifier |license |the |a )bsd\b(?! \S+ clause)",
    ),
    "BSD-2-Clause": (PERMISSIVE, r"(?:bsd 2 clause|2 clause bsd|simplified bsd)\b"),
    "BSD-3-Clause": (
        PERMISSIVE,
        r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)\b",
    ),
    "BSL-1.0": (PERMISSIVE, r"(?:boost software license|bsl 1 0)\b"),
    "ISC": (
        PERMISSIVE,
        r"(?:isc license|(?<=under |identifier |license |or |and )isc)\b",
    ),
    "MIT": (
        PERMISSIVE,
        r"(?:(?:mit|expat)(?: style)? license|(?<=under |identifier |license |or |and )mit)\b",
    ),
    "Zlib": (
        PERMISSIVE,
        r"(?:zlib license|(?<=under |identifier |license |or |and )zlib)\b",
    ),
    "CC0-1.0": (PUBLIC_DOMAIN, r"(?:cc0|creative commons zero)\b"),
    "Unlicense": (PUBLIC_DOMAIN, r"unlicense\b"),
}

# Patterns by sentence ID: licence clauses, rights statements, and grants of a named licence.
SENTENCE_PATTERNS = {
    "mit-permission": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": r"copyright notice and this permission notice (?:\S+ ){0,5}shall be included in all copies",
    "isc-permission": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or",
    "isc-disclaimer": r"the software is provided as is and (?:\S+ ){1,4}disclaims? all warranties",
    "bsd-permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the (?:above )?copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": r"be used to endorse or promote products derived from",
    "zlib-permission": r"permission is granted to anyone to use this software for any purpose including commercial",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "apache-title": r"apache license version 2 0 january 2004",
    "gpl-2-title": r"gnu general public license version 2 june 1991",
    "gpl-3-title": r"gnu general public license version 3 29 june 2007",
    "unencumbered": r"this is free and unencumbered software",
    "public-domain": r"(?<!not )(?:released|placed|dedicated|work is|file is) (?:in|into|to) the public domain",
    "rights-reserved": r"all rights reserved",
    **{
        f"under-{license_id}": _GRANTED + name_pattern
        for license_id, (_, name_pattern) in LICENSE_NAME_PATTERNS.items()
    },
    UNKNOWN_GRANT: (
        rf"(?<!not )(?:spdx license identifier |{_LICENSED} {_UNDER_OTHER_LICENSE}"
        rf"|{_OFFERED} {_UNDER_OTHER_LICENSE}(?:\S+ ){{1,12}}?license\b)"
    ),
}

# Rules are tried in order. A match consumes its sentences, so a rule must precede any that match a subset of them.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        ("bsd-permission", "bsd-source", "bsd-binary", "bsd-advertising"),
    ),
    LicenseRule(
        "BSD-3-Clause",
        PERMISSIVE,
        ("bsd-permission", "bsd-source", "bsd-binary", "bsd-endorsement"),
    ),
    LicenseRule(
        "BSD-2-Clause", PERMISSIVE, ("bsd-permission", "bsd-source", "bsd-binary")
    ),
    LicenseRule("BSD-1-Clause", PERMISSIVE, ("bsd-permission", "bsd-source")),
    LicenseRule("MIT", PERMISSIVE, ("mit-permission", "mit-notice")),
    LicenseRule("MIT-0", PERMISSIVE, ("mit-permission",)),
    LicenseRule("ISC", PERMISSIVE, ("isc-permission", "isc-disclaimer")),
    LicenseRule("Zlib", PERMISSIVE, ("zlib-permission", "zlib-origin")),
    LicenseRule("Apache-2.0", PERMISSIVE, ("apache-title",)),
    LicenseRule("GPL-2.0", COPYLEFT, ("gpl-2-title",)),
    LicenseRule("GPL-3.0", COPYLEFT, ("gpl-3-title",)),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, ("unencumbered", "public-domain")),
    *(
        LicenseRule(license_id, category, (f"under-{license_id}",))
        for license_id, (category, _) in LICENSE_NAME_PATTERNS.items()
    ),
    LicenseRule("Unknown", UNKNOWN, (UNKNOWN_GRANT,)),
    LicenseRule("Public-Domain", PUBLIC_DOMAIN, ("public-domain",)),
    LicenseRule("All-Rights-Reserved", PROPRIETARY, ("rights-reserved",)),
)

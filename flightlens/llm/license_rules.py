"""Known licence sentence patterns and the ordered rules that map them to licences.

The patterns quote the public licence texts and their usual notices. They are matched against
normalised sentences: lower case, "license" for "licence", and one space for each run of
non-alphanumeric characters, so that version 2.0 becomes "2 0". Rules are named by SPDX identifier.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)

# Prefilter: a sentence is matched only if it contains one of these after lower-casing, before normalisation.
KEYWORDS = (
    "licen",
    "right",
    "permi",
    "warrant",
    "misrepresent",
    "unencumbered",
    "apache",
    "bsd",
    "gpl",
    "commons",
    "cc0",
    "cc by",
    "cc-by",
    " mpl",
    " epl",
    "under mit",
    "under isc",
)


class Rule(NamedTuple):
    """A licence and the ordered sentence ids that identify it. An id ending in ``?`` is optional."""

    license: str
    category: str
    sentences: tuple[str, ...]


def _notice_pattern(name_pattern: str, preposition: str = "under|to") -> str:
    """Build a regex for a statement that a work is under a licence, excluding bare mentions and negations."""
    verbs = "licensed|released|distributed|published|available|provided|shared|modify it|modify this document|subject"
    grant = rf"(?<!not )(?<!never )(?<!no longer )(?<!n t )(?:{verbs})(?: to you)? (?:{preposition})"
    article = "(?: the terms of)?(?: either(?: of)?| both)?(?: the| an?)?"
    return rf"(?:{grant}{article}|license identifier|^license) (?:{name_pattern})"


_LICENSE_PREFIX_PATTERN = r"(?:mit|isc|bsd|apache|boost|gnu|mozilla|mpl|eclipse|epl|cc0?|creative|unlicense)\b|[al]?gpl"

# A notice may name several licences. In a sentence matching the offer pattern, each additional licence
# name is expanded into its own notice.
LICENSE_OFFER_PATTERN = _notice_pattern(_LICENSE_PREFIX_PATTERN, "under")
ADDITIONAL_LICENSE_PATTERN = f" (?:or|and)(?: the| an?)? (?={_LICENSE_PREFIX_PATTERN})"
ADDITIONAL_NOTICE_PREFIX = " license and license identifier "


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f"(?:version |v ?)?{major}" + (
        r"(?: 0)?(?! [1-9]\b)" if minor == "0" else f" {minor}"
    )


_GNU_NAMES = {
    "AGPL": "gnu affero general public license|(?:gnu )?agpl",
    "LGPL": "gnu (?:lesser|library) general public license|(?:gnu )?lgpl",
    "GPL": "gnu general public license|(?:gnu )?gpl",
    "GFDL": "gnu free documentation license|gnu fdl|gfdl",
}
_GNU_VERSIONS = {
    "AGPL": ("3.0",),
    "LGPL": ("2.0", "2.1", "3.0"),
    "GPL": ("1.0", "2.0", "3.0"),
    "GFDL": ("1.1", "1.2", "1.3"),
}
_GNU_LICENSES = {
    f"{family}-{version}": (
        f"(?:{_GNU_NAMES[family]})(?: as published by the free software foundation)?(?: either)? ?{_version_pattern(version)}"
    )
    for family, versions in _GNU_VERSIONS.items()
    for version in versions
}


def _gnu_rules(name: str) -> tuple[Rule, ...]:
    """Build the rules for a GNU licence. Only a notice can allow later versions; the licence text itself does not."""
    category = "weak_copyleft" if name.startswith("LGPL") else "copyleft"
    key = name.lower()
    return (
        Rule(f"{name}-or-later", category, (f"{key}-notice", "or-later")),
        Rule(f"{name}-only", category, (f"{key}-notice",)),
        Rule(f"{name}-only", category, (f"{key}-title", "gnu-verbatim")),
    )


_CC_TERMS = {
    "BY": "by|attribution",
    "NC": "nc|non ?commercial",
    "SA": "sa|share ?alike",
    "ND": "nd|no ?deriv(?:s|atives|ative works)",
}
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _cc_notice_pattern(terms: str, version: str) -> str:
    terms_pattern = " ".join(f"(?:{_CC_TERMS[term]})" for term in terms.split("-"))
    return _notice_pattern(
        f"(?:cc|creative commons) {terms_pattern}(?: license)? {_version_pattern(version)}"
    )


SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies",
    "mit-notice": _notice_pattern("mit(?: license|$)|(?<=identifier )mit"),
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "isc-condition": "provided that the above copyright notice and this permission notice appear in all copies",
    "isc-notice": _notice_pattern("isc(?: license|$)|(?<=identifier )isc"),
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorsement": "be used to endorse or promote products derived from this software without specific prior",
    "bsd-2-notice": _notice_pattern("bsd 2 clause|2 clause bsd|simplified bsd"),
    "bsd-3-notice": _notice_pattern("bsd 3 clause|3 clause bsd|(?:new|modified) bsd"),
    "zlib-grant": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "zlib-altered": "altered source versions must be plainly marked as such",
    "apache-2.0-notice": _notice_pattern(
        f"apache(?: software)?(?: license)? {_version_pattern('2.0')}"
    ),
    "compliance": "you may not use this file except in compliance with the license",
    "apache-2.0-title": "apache license version 2 0 january 2004",
    "apache-definition": "license shall mean the terms and conditions for use reproduction and distribution",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "boost-condition": "the copyright notices in the software and this entire statement",
    "boost-notice": _notice_pattern(
        f"(?:boost software license|bsl) {_version_pattern('1.0')}"
    ),
    "psf-title": "python software foundation license version 2",
    "psf-parties": "this license agreement is between the python software foundation",
    "artistic-title": "the artistic license$",
    "artistic-intent": "the intent of this document is to state the conditions under which a package may be copied",
    "artistic-2.0-notice": _notice_pattern(
        f"artistic(?: license)? {_version_pattern('2.0')}"
    ),
    "mpl-1.1-notice": _notice_pattern(
        f"(?:mozilla public license|mpl) {_version_pattern('1.1')}"
    ),
    "mpl-2.0-notice": _notice_pattern(
        f"(?:mozilla public license|mpl) {_version_pattern('2.0')}"
    ),
    "epl-1.0-notice": _notice_pattern(
        f"(?:eclipse public license|epl) {_version_pattern('1.0')}"
    ),
    "epl-2.0-notice": _notice_pattern(
        f"(?:eclipse public license|epl) {_version_pattern('2.0')}"
    ),
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "unlicense-notice": _notice_pattern("unlicense"),
    "cc0-notice": _notice_pattern("cc0|creative commons (?:cc0|zero)"),
    "no-warranty": "th(?:e|is) software is provided (?:by .{1,100}? )?as is",
    "or-later": "(?:at your option )?any later version|[0-9] or later",
    "rights-reserved": "all rights reserved",
    "gnu-verbatim": "everyone is permitted to copy and distribute verbatim copies of this license document",
    **{
        f"{name.lower()}-notice": _notice_pattern(pattern)
        for name, pattern in _GNU_LICENSES.items()
    },
    **{
        f"{name.lower()}-title": rf"{pattern}(?: \d+)? [a-z]+ \d{{4}}"
        for name, pattern in _GNU_LICENSES.items()
    },
    **{
        f"cc-{terms.lower()}-{version}-notice": _cc_notice_pattern(terms, version)
        for terms in _CC_CATEGORIES
        for version in _CC_VERSIONS
    },
}

ALL_RIGHTS_RESERVED = Rule("All-Rights-Reserved", "proprietary", ("rights-reserved",))

# A rule consumes the sentences it matches, so a rule that extends another must come first.
RULES = (
    Rule("MIT", "permissive", ("mit-grant", "mit-condition", "no-warranty?")),
    Rule("MIT-0", "permissive", ("mit-grant", "no-warranty")),
    Rule("MIT", "permissive", ("mit-notice",)),
    Rule("ISC", "permissive", ("isc-grant", "isc-condition", "no-warranty?")),
    Rule("0BSD", "permissive", ("isc-grant", "no-warranty")),
    Rule("ISC", "permissive", ("isc-notice",)),
    Rule(
        "BSD-3-Clause",
        "permissive",
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement", "no-warranty?"),
    ),
    Rule(
        "BSD-2-Clause",
        "permissive",
        ("bsd-grant", "bsd-source", "bsd-binary", "no-warranty?"),
    ),
    Rule("BSD-3-Clause", "permissive", ("bsd-3-notice",)),
    Rule("BSD-2-Clause", "permissive", ("bsd-2-notice",)),
    Rule("Zlib", "permissive", ("zlib-grant", "zlib-origin", "zlib-altered")),
    Rule("Apache-2.0", "permissive", ("apache-2.0-notice", "compliance?")),
    Rule("Apache-2.0", "permissive", ("apache-2.0-title", "apache-definition")),
    Rule("BSL-1.0", "permissive", ("boost-grant", "boost-condition", "no-warranty?")),
    Rule("BSL-1.0", "permissive", ("boost-notice",)),
    Rule("PSF-2.0", "permissive", ("psf-title", "psf-parties")),
    Rule("Artistic-1.0", "weak_copyleft", ("artistic-title", "artistic-intent")),
    Rule("Artistic-2.0", "weak_copyleft", ("artistic-2.0-notice",)),
    Rule("MPL-1.1", "weak_copyleft", ("mpl-1.1-notice", "compliance?")),
    Rule("MPL-2.0", "weak_copyleft", ("mpl-2.0-notice",)),
    Rule("EPL-1.0", "weak_copyleft", ("epl-1.0-notice",)),
    Rule("EPL-2.0", "weak_copyleft", ("epl-2.0-notice",)),
    Rule("Unlicense", "public_domain", ("unlicense-grant",)),
    Rule("Unlicense", "public_domain", ("unlicense-notice",)),
    Rule("CC0-1.0", "public_domain", ("cc0-notice",)),
    *(rule for name in _GNU_LICENSES for rule in _gnu_rules(name)),
    *(
        Rule(
            f"CC-{terms}-{version}", category, (f"cc-{terms.lower()}-{version}-notice",)
        )
        for terms, category in _CC_CATEGORIES.items()
        for version in _CC_VERSIONS
    ),
    ALL_RIGHTS_RESERVED,
)

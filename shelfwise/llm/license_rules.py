"""Built-in sentence patterns and rules for license detection.

Patterns are Java regular expressions over normalized sentences: lower case, "licence" spelled
"license", and each run of non-alphanumeric characters collapsed to one space.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CLASSES = (
    "public-domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)


class Rule(NamedTuple):
    """An ordered sequence of sentence ids that identifies a license."""

    license: str
    license_class: str
    sentences: str


# Prefilter: text without a cue is skipped, so every alternative of every pattern must require one.
# It runs on raw text, where "_" also separates words, which a regex word boundary would miss.
LICENSE_CUE_PATTERN = (
    r"(?i)licen[sc]|copyright|reserved|warrant|redistribut|domain|permission|notice"
    r"|governed|covered|subject|under(?![a-z])"
)

_NOTICE_PREFIX = (
    r"(?:\b(?<!not |never |longer )(?:licensed|released|distributed|available|published|provided"
    r"|modify it)(?: \w+){0,3}? under|\b(?:governed|covered) by|\bsubject to"
    r"|\blicense identifier|^license)"
)


def _notice_pattern(name: str, title: str | None = None) -> str:
    """Build a regex matching a notice for the named license, or the ``title`` of its full text."""
    notice = rf"{_NOTICE_PREFIX}(?: \w+){{0,12}}? (?:{name})\b"
    return f"{notice}|{title}" if title else notice


def _version_pattern(name: str, version: str) -> str:
    return rf"(?:{name})(?: ?v? ?| (?:[a-z]+ ){{0,12}}?(?:version |v ?)){version}\b"


def _creative_commons_pattern(terms: str) -> str:
    """Build a regex for a Creative Commons notice with attribution plus exactly ``terms``."""
    extra_terms = "nc|nd|sa|non ?commercial|no ?deriv[a-z]*|share ?alike"
    return _notice_pattern(
        rf"(?:cc|creative commons) (?:by|attribution){terms}(?! (?:{extra_terms})\b)"
    )


_GPL = r"(?<!lesser |library |affero )(?:gpl|general public license)"
_LGPL = r"lgpl|(?:lesser|library) (?:gpl|general public license)"
_AGPL = r"agpl|affero (?:gpl|general public license)"
_NC = " (?:nc|non ?commercial)"
_ND = " (?:nd|no ?deriv[a-z]*)"
_SA = " (?:sa|share ?alike)"

# A sentence that matches several patterns gets all their ids, in this order.
SENTENCE_PATTERNS = {
    "RESERVED": r"\ball rights reserved\b",
    "MIT_GRANT": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_CONDITION": r"above copyright notice and this permission notice .{0,40}shall be included",
    "ISC_GRANT": r"permission to use copy modify and (?:or )?distribute this software for any"
    r" purpose with or without fee is hereby granted provided",
    "BSD_GRANT": r"redistribution and use in source and binary forms .{0,40}are permitted",
    "BSD_SOURCE": r"redistributions of source code must retain the above copyright notice",
    "BSD_BINARY": r"redistributions in binary form must reproduce the above copyright notice",
    "BSD_NAME": r"be used to endorse or promote products derived from this software without"
    r" specific prior written permission",
    "AS_IS": r"software is provided (?:\w+ ){0,10}as is (?:\w+ ){0,8}warrant",
    "UNLICENSE": r"free and unencumbered software released into the public domain",
    "DEDICATION": r"\b(?:is|are) (?:hereby )?(?:released|placed|dedicated) (?:in|into|to) the"
    r" public domain",
    "MIT": _notice_pattern(r"mit(?= license| style| or | and |$)|(?<=identifier )mit"),
    "ISC": _notice_pattern("isc"),
    "BSD_2": _notice_pattern("bsd 2 clause|2 clause bsd|simplified bsd"),
    "BSD_3": _notice_pattern("bsd 3 clause|3 clause bsd|new bsd"),
    "APACHE_2": _notice_pattern(
        _version_pattern("apache", "2"), "apache license version 2 0 january 2004"
    ),
    "MPL_2": _notice_pattern(_version_pattern("mpl|mozilla public license", "2")),
    "LGPL_2_1": _notice_pattern(
        _version_pattern(_LGPL, "2 1"), "public license version 2 1 february 1999"
    ),
    "LGPL_3": _notice_pattern(
        _version_pattern(_LGPL, "3"), "lesser general public license version 3 29 june"
    ),
    "AGPL_3": _notice_pattern(
        _version_pattern(_AGPL, "3"), "public license version 3 19 november 2007"
    ),
    "GPL_2": _notice_pattern(
        _version_pattern(_GPL, "2"), "gnu general public license version 2 june 1991"
    ),
    "GPL_3": _notice_pattern(
        _version_pattern(_GPL, "3"), "gnu general public license version 3 29 june 2007"
    ),
    "OR_LATER": r"\bor (?:at your option )?(?:any )?later\b",
    "GPL": _notice_pattern(_GPL),
    "CC0": _notice_pattern("cc0|creative commons zero"),
    "CC_BY": _creative_commons_pattern(""),
    "CC_BY_SA": _creative_commons_pattern(_SA),
    "CC_BY_ND": _creative_commons_pattern(_ND),
    "CC_BY_NC": _creative_commons_pattern(_NC),
    "CC_BY_NC_SA": _creative_commons_pattern(_NC + _SA),
    "CC_BY_NC_ND": _creative_commons_pattern(_NC + _ND),
}
# Fallback for unknown licenses, used when a sentence matches none of the patterns above.
OTHER_LICENSE = (
    r"\b(?<!not |never |longer )licensed under\b|\bspdx license identifier\b"
)

# Rules apply in order and consume the sentences they match, so more specific rules come first.
RULES = (
    Rule("MIT", "permissive", "MIT_GRANT MIT_CONDITION"),
    Rule("MIT-0", "permissive", "MIT_GRANT AS_IS"),
    Rule("ISC", "permissive", "ISC_GRANT AS_IS"),
    Rule("BSD-3-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_NAME"),
    Rule("BSD-2-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY AS_IS"),
    Rule("LGPL-2.1-or-later", "copyleft", "LGPL_2_1 OR_LATER"),
    Rule("LGPL-2.1-only", "copyleft", "LGPL_2_1"),
    Rule("LGPL-3.0-or-later", "copyleft", "LGPL_3 OR_LATER"),
    Rule("LGPL-3.0-only", "copyleft", "LGPL_3"),
    Rule("AGPL-3.0-or-later", "copyleft", "AGPL_3 OR_LATER"),
    Rule("AGPL-3.0-only", "copyleft", "AGPL_3"),
    Rule("GPL-2.0-or-later", "copyleft", "GPL_2 OR_LATER GPL?"),
    Rule("GPL-2.0-only", "copyleft", "GPL_2 GPL?"),
    Rule("GPL-3.0-or-later", "copyleft", "GPL_3 OR_LATER GPL?"),
    Rule("GPL-3.0-only", "copyleft", "GPL_3 GPL?"),
    Rule("GPL-1.0-or-later", "copyleft", "GPL"),
    Rule("MPL-2.0", "copyleft", "MPL_2"),
    Rule("MIT", "permissive", "MIT"),
    Rule("ISC", "permissive", "ISC"),
    Rule("BSD-2-Clause", "permissive", "BSD_2"),
    Rule("BSD-3-Clause", "permissive", "BSD_3"),
    Rule("Apache-2.0", "permissive", "APACHE_2"),
    Rule("CC-BY", "permissive", "CC_BY"),
    Rule("CC-BY-SA", "copyleft", "CC_BY_SA"),
    Rule("CC-BY-ND", "restricted", "CC_BY_ND"),
    Rule("CC-BY-NC", "restricted", "CC_BY_NC"),
    Rule("CC-BY-NC-SA", "restricted", "CC_BY_NC_SA"),
    Rule("CC-BY-NC-ND", "restricted", "CC_BY_NC_ND"),
    Rule("CC0-1.0", "public-domain", "CC0"),
    Rule("Unlicense", "public-domain", "UNLICENSE"),
    Rule("Public-Domain", "public-domain", "DEDICATION"),
    # A grant that isn't followed by its usual conditions has been modified or truncated.
    Rule("Unknown", "unknown", "MIT_GRANT"),
    Rule("Unknown", "unknown", "ISC_GRANT"),
    Rule("Unknown", "unknown", "BSD_GRANT"),
    Rule("Unknown", "unknown", "OTHER_LICENSE"),
    Rule("All-Rights-Reserved", "proprietary", "RESERVED"),
)

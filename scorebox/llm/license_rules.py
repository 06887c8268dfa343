"""Sentence patterns for the licence scanner, and the rules that map sentence sequences to licences.

Patterns match normalised text: lower case, punctuation replaced by a single space (``2.0`` becomes ``2 0``), and
the substitutions in :data:`EQUIVALENTS` applied.
"""

from __future__ import annotations

from dataclasses import dataclass

# Prefilter: every known sentence contains one of these substrings, so other sentences skip pattern matching.
KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "(c)",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "domain",
    "gpl",
    "creative",
    "cc0",
    "cc by",
    "cc-by",
    "endorse",
    "advertising",
    "misrepresent",
    "notice",
)

# (pattern, replacement) pairs that map spelling variants to a canonical form.
EQUIVALENTS = (
    (r"licence", "license"),
    (r"\b(?:gnu )?(?:lesser|library) general public license", "lgpl"),
    (r"\b(?:gnu )?affero general public license", "agpl"),
    (r"\b(?:gnu )?general public license", "gpl"),
    (r"\b(?:gnu )?([al]?gpl)(?: \1\b)?", "$1"),
    (r"(?:(?<=gpl)v| v| ver) ?(?=\d)", " version "),
    (r"creative commons attribution", "cc by"),
    (r"\bnon ?commercial", "nc"),
    (r"\bshare ?alike", "sa"),
    (r"\bno ?deriv(?:ative)?s", "nd"),
)

# Matches phrases stating that a licence applies, excluding plain mentions and negations.
_APPLIES = (
    r"(?:(?<!not )(?<!never )(?<!no longer )\b(?:licensed|released|distributed|available|published|provided|covered"
    r"|governed|modify it)(?: to you)? (?:under|by)|subject to|^(?:spdx )?license(?: identifier)?)"
    r"(?: the terms(?: and conditions)? of)?(?: the| an?)? "
)
_VERSION = r"(?: license)?(?: as published by the free software foundation)?(?: either)?(?: version)? "

# SPDX identifier -> name pattern, for licences that a single sentence can grant by name.
_NAMES = {
    "MIT": r"mit(?: license|$)",
    "ISC": r"isc(?: license|$)",
    "Zlib": r"zlib(?: license|$)",
    "Unlicense": r"unlicense",
    "BSD-2-Clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": r"(?:bsd 3 clause|3 clause bsd|new bsd)",
    "Apache-2.0": rf"apache(?: software)?{_VERSION}2",
    "MPL-2.0": rf"(?:mpl|mozilla public){_VERSION}2",
    "EPL-1.0": rf"(?:epl|eclipse public){_VERSION}1",
    "EPL-2.0": rf"(?:epl|eclipse public){_VERSION}2",
    "BSL-1.0": rf"(?:bsl|boost software){_VERSION}1 0",
    "CC0-1.0": r"(?:cc0|creative commons (?:zero|cc0))",
    **{
        f"CC-{terms.upper().replace(' ', '-')}-{version}.0": rf"cc {terms}{_VERSION}{version} 0"
        for terms in ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
        for version in (3, 4)
    },
}
# GNU licences, which have both a single-version and an "or later" variant.
_GNU_NAMES = {
    "GPL-2.0": rf"gpl{_VERSION}2",
    "GPL-3.0": rf"gpl{_VERSION}3",
    "LGPL-2.1": rf"lgpl{_VERSION}2 1",
    "LGPL-3.0": rf"lgpl{_VERSION}3",
    "AGPL-3.0": rf"agpl{_VERSION}3",
}
_GRANTS = {
    **{
        f"{name}-or-later": rf"{pattern}\b.{{0,60}}\blater"
        for name, pattern in _GNU_NAMES.items()
    },
    **_GNU_NAMES,
    **_NAMES,
}

# Sentence id -> pattern. Order matters: a sentence gets the id of the first matching pattern.
SENTENCES = {
    **{f"grant-{name}": rf"{_APPLIES}{pattern}\b" for name, pattern in _GRANTS.items()},
    "mit-permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-keep-notice": r"above copyright notice and this permission notice.{0,40} shall be included in all copies",
    "isc-permission": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or",
    "bsd-permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the(?: above)? copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the(?: above)? copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd-no-endorsement": r"be used to endorse or promote products derived from this software",
    "zlib-permission": r"permission is granted to anyone to use this software for any purpose including commercial",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "unlicense-release": r"this is free and unencumbered software released into the public domain",
    "public-domain": r"(?<!not )\b(?:is|are|released|placed|dedicated) (?:in|into|to) the public domain",
    "no-warranty": r"\bas is\b.{0,80}warrant|without any warranty",
    "all-rights-reserved": r"\ball rights reserved",
    "copyright": r"^(?:copyright |c )+(?:\d{4}|by\b)|^copyright c\b",
}


@dataclass(frozen=True)
class Rule:
    """A licence and the ordered sentence ids that identify it, with at most ``gap`` others between consecutive ids.

    A ``fallback`` rule applies only when no regular rule matches.
    """

    license: str
    sentences: tuple[str, ...]
    gap: int = 1
    fallback: bool = False


_BSD = ("bsd-permission", "bsd-source", "bsd-binary")

# Rules are applied in order and consume the sentences they match, so longer rules must come first.
RULES = (
    Rule("BSD-4-Clause", (*_BSD, "bsd-advertising", "bsd-no-endorsement")),
    Rule("BSD-3-Clause", (*_BSD, "bsd-no-endorsement")),
    Rule("BSD-2-Clause", _BSD),
    Rule("MIT", ("mit-permission", "mit-keep-notice")),
    Rule("MIT-0", ("mit-permission", "no-warranty"), gap=0),
    Rule("ISC", ("isc-permission", "no-warranty")),
    Rule("Zlib", ("zlib-permission", "zlib-origin")),
    Rule("Unlicense", ("unlicense-release",)),
    *(Rule(name, (f"grant-{name}",)) for name in _GRANTS),
    Rule("Public-Domain", ("public-domain",), fallback=True),
    Rule("All-Rights-Reserved", ("all-rights-reserved",), fallback=True),
)

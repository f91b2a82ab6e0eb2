"""Known licence sentence patterns, and the rules that map sentence sequences to licences.

A sentence pattern is a regular expression over a normalised sentence: lower case, the spelling
"license", single spaces between words, and no punctuation except dots in version numbers. A rule
is a regular expression over space-separated sentence identifiers. Licences are named by their SPDX
identifiers, or by their family name if no version is stated.
"""

from __future__ import annotations

from dataclasses import dataclass

# Licence categories, ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# Every clause, grant and legal term contains one of these stems; licence names only match within
# a grant. Stems must not span words, because they are matched before the text is normalised.
_STEMS = """
    licen copyright © reserved permission warrant distribut domain commons liab misrepresent
    advertising endorse provided under terms governed covered cc
""".split()


@dataclass(frozen=True)
class Rule:
    license: str
    category: str
    sequence: str


@dataclass(frozen=True)
class Catalogue:
    """Patterns and rules in precedence order. Each rule consumes the sentences that it matches."""

    clauses: dict[str, str]
    """Patterns for licence text sentences, keyed by identifier. The first match is used."""
    grant: str
    names: dict[str, str]
    """Licence name patterns. A non-clause sentence matching `grant` is tagged with every match."""
    rules: tuple[Rule, ...]
    stems: tuple[str, ...] = ()
    """Optional prefilter. If set, every sentence that a pattern can match must contain a stem."""
    legal: str = (
        r"licens\w*|copyright\w*|warrant(y|ies)|redistribut\w*|liability|public domain"
    )
    """Fallback pattern. A sentence that matches only this is reported as unknown."""


# Distinctive phrases of the standard licence texts.
_CLAUSES = {
    "DENIAL": r"(not|never|no longer|isn t) (\w+ )?(licensed|released|distributed|available) under",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": "copyright notice and this permission notice (.{1,60} )?shall be included",
    "ISC_GRANT": "permission to use copy modify and (or )?distribute this software for any purpose "
    "with or without fee is hereby granted provided that the above copyright notice",
    "ZERO_BSD_GRANT": "permission to use copy modify and or distribute this software for any "
    "purpose with or without fee is hereby granted$",
    "BSD_GRANT": "redistribution and use in source and binary forms",
    "BSD_SOURCE": "redistributions of source code must retain the above copyright notice",
    "BSD_BINARY": "redistributions in binary form must reproduce the above copyright notice",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software",
    "BSD_ENDORSEMENT": "to endorse or promote products derived from this software",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose",
    "ZLIB_ORIGIN": "the origin of this software must not be misrepresented",
    "UNLICENSE_GRANT": "this is free and unencumbered software released into the public domain",
    "AS_IS": "provided (by .{1,120} )?as is",
    "NO_LIABILITY": "in no event (shall|will) .{1,200} liable",
    "RESERVED": "all rights reserved",
}

_GRANT_PATTERN = (
    r"(licensed|released|distributed|published|available|provided|shared|offered) (\w+ ){0,3}under"
    r"|(under|subject to) the terms|(governed|covered) by|spdx license identifier|^license"
    r"|(in|into|to) the public domain|creativecommons org|^cc( by|0)"
)


def _version(number: str) -> str:
    major, minor = number.split(".")
    return rf"(version |v ?)?{major}(\.{minor}){'?' if minor == '0' else ''}(?![.\d])"


def _build_gnu_entries(
    family: str, title: str, versions: list[str]
) -> list[tuple[str, str, str]]:
    name = f"({title} license|{family.lower()})"
    infix = "( as published by the free software foundation)?( either)? ?"
    versioned = [
        (
            f"{family}-{number}",
            "copyleft",
            f"{name}{infix}{version}|{version} of the gnu {name}",
        )
        for number, version in zip(versions, map(_version, versions), strict=True)
    ]
    return [*versioned, (family, "copyleft", name)]


def _build_creative_commons_entries(
    terms: str, category: str
) -> list[tuple[str, str, str]]:
    long_forms = {
        "NC": "non ?commercial",
        "SA": "share ?alike",
        "ND": "no ?deriv(ative)?s",
    }
    conditions = "".join(
        f" ({term.lower()}|{long_forms[term]})" for term in terms.split("-")[1:]
    )
    name = f"(cc|creative commons|creativecommons org licenses) (by|attribution){conditions}"
    versioned = [
        (f"CC-{terms}-{v}", category, f"{name} {_version(v)}") for v in ("4.0", "3.0")
    ]
    return [*versioned, (f"CC-{terms}", category, name)]


# (licence, category, name pattern). A longer name must precede any shorter name it contains.
_NAMED_LICENSES = [
    *_build_gnu_entries("AGPL", "affero general public", ["3.0"]),
    *_build_gnu_entries("LGPL", "(lesser|library) general public", ["3.0", "2.1"]),
    *_build_gnu_entries("GPL", "general public", ["3.0", "2.0"]),
    *_build_gnu_entries("GFDL", "free documentation", ["1.3"]),
    ("MPL-2.0", "copyleft", f"(mozilla public license|mpl) {_version('2.0')}"),
    ("EPL-2.0", "copyleft", f"(eclipse public license|epl) {_version('2.0')}"),
    *_build_creative_commons_entries("BY-NC-SA", "restricted"),
    *_build_creative_commons_entries("BY-NC-ND", "restricted"),
    *_build_creative_commons_entries("BY-NC", "restricted"),
    *_build_creative_commons_entries("BY-ND", "restricted"),
    *_build_creative_commons_entries("BY-SA", "copyleft"),
    *_build_creative_commons_entries("BY", "permissive"),
    ("Apache-2.0", "permissive", f"apache (software )?(license )?{_version('2.0')}"),
    ("Apache", "permissive", "apache (software )?license"),
    ("BSD-3-Clause", "permissive", "bsd 3 clause|(3 clause|new|modified) bsd"),
    ("BSD-2-Clause", "permissive", "bsd 2 clause|(2 clause|simplified) bsd"),
    ("BSD", "permissive", "bsd (style )?license"),
    (
        "MIT",
        "permissive",
        "mit (style )?license|(?<=(under|license|identifier|or|and) (the )?)mit",
    ),
    ("ISC", "permissive", "isc"),
    ("Zlib", "permissive", "zlib"),
    ("Unlicense", "public_domain", "unlicense"),
    ("CC0-1.0", "public_domain", "cc0|creative commons zero|publicdomain zero"),
    ("Public-Domain", "public_domain", "(?<!not )(in|into|to) the public domain"),
]


def _to_clause_id(license_id: str) -> str:
    return "UNDER_" + license_id.upper().replace("-", "_").replace(".", "_")


_BSD_CLAUSES = "BSD_GRANT BSD_SOURCE BSD_BINARY"
_DISCLAIMER = "AS_IS? NO_LIABILITY?"

DEFAULT_CATALOGUE = Catalogue(
    clauses=_CLAUSES,
    grant=_GRANT_PATTERN,
    names={
        _to_clause_id(license_id): pattern for license_id, _, pattern in _NAMED_LICENSES
    },
    rules=(
        # "All rights reserved" directly before a grant is treated as part of the copyright notice.
        Rule("BSD-4-Clause", "permissive", f"RESERVED? {_BSD_CLAUSES} BSD_ADVERTISING"),
        Rule(
            "BSD-3-Clause",
            "permissive",
            f"RESERVED? {_BSD_CLAUSES} BSD_ENDORSEMENT {_DISCLAIMER}",
        ),
        Rule("BSD-2-Clause", "permissive", f"RESERVED? {_BSD_CLAUSES} {_DISCLAIMER}"),
        Rule("MIT", "permissive", f"RESERVED? MIT_GRANT MIT_NOTICE {_DISCLAIMER}"),
        Rule("MIT-0", "permissive", "RESERVED? MIT_GRANT AS_IS NO_LIABILITY?"),
        Rule("ISC", "permissive", f"RESERVED? ISC_GRANT {_DISCLAIMER}"),
        Rule("0BSD", "permissive", f"RESERVED? ZERO_BSD_GRANT {_DISCLAIMER}"),
        Rule("Zlib", "permissive", f"RESERVED? {_DISCLAIMER} ZLIB_GRANT ZLIB_ORIGIN"),
        Rule(
            "Unlicense",
            "public_domain",
            "UNLICENSE_GRANT UNKNOWN* UNDER_PUBLIC_DOMAIN?",
        ),
        *[
            Rule(name, category, f"RESERVED? {_to_clause_id(name)}")
            for name, category, _ in _NAMED_LICENSES
        ],
        Rule("All-Rights-Reserved", "proprietary", "RESERVED"),
    ),
    stems=tuple(_STEMS),
)

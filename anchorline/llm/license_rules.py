"""Known license sentence patterns and the rules that map them to licenses.

Patterns apply to normalised sentences: lowercased, with "licence" spelled "license", and with
punctuation replaced by single spaces, except for dots inside a number and a plus sign after one.
"""

import re
from typing import NamedTuple


class SentencePattern(NamedTuple):
    """A regex that identifies a known license sentence.

    If `name` is true, the pattern is a license name. Names only match in sentences that grant a
    license, so passing mentions are ignored.
    """

    identifier: str
    pattern: str
    name: bool = False


class LicenseRule(NamedTuple):
    """A rule that maps a sequence of sentence identifiers to a license.

    `sentences` lists consecutive identifiers, separated by spaces. A trailing `?` makes an
    identifier optional, and `...` is a wildcard for the body of a long license.
    """

    license: str
    category: str
    sentences: str


# Every known sentence contains one of these keywords, so they serve as a cheap prefilter.
KEYWORDS = (
    "licen",
    "under",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "domain",
    "advertising",
    "misrepresented",
    "notice",
    "end of terms",
)

# An unknown sentence matching this pattern might change the terms, so it interrupts a rule match.
LEGAL_PATTERN = r"\b(?:licens|permission|redistribut|warrant)"

GRANT_PATTERN = (
    r"(?<!not |never |longer )\b(?:licensed|released|distributed|published|available|provided"
    r"|offered|modify it) (?:\w+ ){0,3}under\b"
    r"|\b(?:subject to|governed by|covered by)\b|\bspdx license identifier\b|^license\b"
)

# Distinctive phrases from the common short licenses.
CLAUSES = (
    SentencePattern(
        "MIT_GRANT",
        r"permission is hereby granted free of charge to any person obtaining",
    ),
    SentencePattern(
        "MIT_NOTICE",
        r"notice and this permission notice (?:\w+ ){0,5}shall be included",
    ),
    SentencePattern(
        "BSD_GRANT",
        r"redistribution and use in source and binary forms with or without",
    ),
    SentencePattern("BSD_SOURCE", r"redistributions? of source code must retain the"),
    SentencePattern(
        "BSD_BINARY", r"redistributions? in binary form must reproduce the"
    ),
    SentencePattern(
        "BSD_ADVERTS", r"all advertising materials mentioning features or use of"
    ),
    SentencePattern(
        "BSD_ENDORSE", r"be used to endorse or promote products derived from"
    ),
    SentencePattern(
        "ISC_GRANT",
        r"permission to use copy modify and (?:or )?distribute this software",
    ),
    SentencePattern(
        "ISC_NOTICE",
        r"copyright notice and this permission notice appear in all copies",
    ),
    SentencePattern(
        "ZLIB_GRANT",
        r"permission is granted to anyone to use this software for any purpose",
    ),
    SentencePattern(
        "ZLIB_ORIGIN", r"the origin of this software must not be misrepresented"
    ),
    SentencePattern(
        "ZLIB_ALTERED", r"altered source versions must be plainly marked as such"
    ),
    SentencePattern(
        "ZLIB_NOTICE", r"this notice may not be removed or altered from any source"
    ),
    SentencePattern(
        "UNLICENSE_GRANT", r"free and unencumbered software released into the"
    ),
    SentencePattern(
        "PUBLIC_DOMAIN",
        r"\b(?:released|placed|dedicated|is) (?:in|into|to) the public dom",
    ),
    SentencePattern(
        "OR_LATER", r"any later version|(?<=\d) or (?:later|newer)|(?<=\d)\+", name=True
    ),
    SentencePattern(
        "NO_WARRANTY", r"\bas is (?:basis )?(?:without|and)\b|without any warranty"
    ),
    SentencePattern("NO_LIABILITY", r"in no event (?:shall|will) (?:\w+ ){1,12}liable"),
    SentencePattern("RIGHTS_RESERVED", r"\ball rights reserved\b"),
)

# Start and end markers for the long licenses and for the sample notice in a GNU appendix.
BOUNDARY_MARKERS = (
    SentencePattern("APACHE_TITLE", r"\bapache license version 2\.0 january 2004"),
    SentencePattern(
        "APACHE_END", r"accepting any such warranty or additional liability"
    ),
    SentencePattern(
        "ARTISTIC_INTENT", r"state the conditions under which a package may be copied"
    ),
    SentencePattern(
        "BOOST_GRANT",
        r"permission is hereby granted free of charge to any person or organi",
    ),
    SentencePattern(
        "PSF_PARTIES",
        r"this license agreement is between the python software foundation",
    ),
    SentencePattern(
        "PSF_END", r"licensee agrees to be bound by the terms and conditions of this"
    ),
    SentencePattern("END_OF_TERMS", r"\bend of terms and conditions\b"),
    SentencePattern(
        "LGPL_PROXY",
        r"a proxy can decide whether future versions of the gnu lesser general",
    ),
    SentencePattern(
        "GFDL_VERSIONS",
        r"if the document does not specify a version number of this license",
    ),
    SentencePattern(
        "SAMPLE_START",
        r"attach the following notices to|license notices just after the",
    ),
    SentencePattern(
        "SAMPLE_END",
        r"have received a copy of the gnu|license is included in the section",
    ),
)

# Full GNU license texts: (SPDX name, category, title after "GNU", end marker identifier).
GNU_TEXTS = (
    (
        "AGPL-3.0",
        "copyleft",
        "affero general public license version 3 19 nov",
        "END_OF_TERMS",
    ),
    (
        "LGPL-3.0",
        "weak-copyleft",
        "lesser general public license version 3 29 june",
        "LGPL_PROXY",
    ),
    (
        "LGPL-2.1",
        "weak-copyleft",
        "lesser general public license version 2.1 feb",
        "END_OF_TERMS",
    ),
    (
        "LGPL-2.0",
        "weak-copyleft",
        "library general public license version 2 june",
        "END_OF_TERMS",
    ),
    ("GPL-3.0", "copyleft", "general public license version 3 29 june", "END_OF_TERMS"),
    ("GPL-2.0", "copyleft", "general public license version 2 june", "END_OF_TERMS"),
    ("GPL-1.0", "copyleft", "general public license version 1 feb", "END_OF_TERMS"),
    (
        "GFDL-1.3",
        "copyleft",
        "free documentation license version 1.3 3 nov",
        "GFDL_VERSIONS",
    ),
    (
        "GFDL-1.2",
        "copyleft",
        "free documentation license version 1.2 nov",
        "GFDL_VERSIONS",
    ),
)

_BY = r"\b(?:cc by|creative commons (?:attribution|by))"
_NC = r" (?:nc|non ?commercial)"
_SA = r" (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv\w*)"
_NOT_QUALIFIED = r"(?<!affero |lesser |library )"
_CC_VERSIONS = "4.0 3.0 2.5 2.0"

# Licenses granted by name: (SPDX family, category, versions, name pattern).
# When names share a prefix, the longer one must come first.
FAMILIES = (
    ("AGPL", "copyleft", "3.0", r"\b(?:affero general public license|agpl)"),
    (
        "LGPL",
        "weak-copyleft",
        "3.0 2.1 2.0",
        r"\b(?:(?:lesser|library) general public|lgpl)",
    ),
    (
        "GPL",
        "copyleft",
        "3.0 2.0",
        _NOT_QUALIFIED + r"\b(?:general public license|gpl)",
    ),
    ("GFDL", "copyleft", "1.3 1.2", r"\b(?:free documentation license|gfdl)"),
    ("MPL", "weak-copyleft", "2.0 1.1", r"\b(?:mozilla public license|mpl)"),
    ("EPL", "weak-copyleft", "2.0 1.0", r"\b(?:eclipse public license|epl)"),
    ("CC-BY-NC-SA", "non-commercial", _CC_VERSIONS, _BY + _NC + _SA),
    ("CC-BY-NC-ND", "non-commercial", _CC_VERSIONS, _BY + _NC + _ND),
    ("CC-BY-NC", "non-commercial", _CC_VERSIONS, _BY + _NC),
    ("CC-BY-ND", "no-derivatives", _CC_VERSIONS, _BY + _ND),
    ("CC-BY-SA", "copyleft", _CC_VERSIONS, _BY + _SA),
    ("CC-BY", "permissive", _CC_VERSIONS, _BY),
    ("Apache", "permissive", "2.0 1.1", r"\bapache(?! software foundation| org)"),
    (
        "BSD-3-Clause",
        "permissive",
        "",
        r"\b(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
    ),
    (
        "BSD-2-Clause",
        "permissive",
        "",
        r"\b(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    ),
    ("BSD", "permissive", "", r"(?<!clause |new |modified |simplified )\bbsd"),
    (
        "MIT",
        "permissive",
        "",
        r"(?:(?<=under |or |and |identifier |license )mit|\bmit license)",
    ),
    ("ISC", "permissive", "", r"\bisc"),
    ("Zlib", "permissive", "", r"\bzlib"),
    ("CC0-1.0", "public-domain", "", r"\b(?:cc0|creative commons zero)"),
    ("Unlicense", "public-domain", "", r"\bunlicense"),
)

# These families distinguish between "-only" and "-or-later" versions.
_GNU_FAMILIES = ("AGPL", "LGPL", "GPL", "GFDL")

_APPENDIX = "... SAMPLE_START ... SAMPLE_END"
_BSD_START = "RIGHTS_RESERVED? BSD_GRANT BSD_SOURCE BSD_BINARY"
_FULL_TEXT_RULES = (
    LicenseRule("Apache-2.0", "permissive", "APACHE_TITLE ... APACHE_END"),
    LicenseRule(
        "Artistic-1.0", "weak-copyleft", "ARTISTIC_INTENT ... BSD_ENDORSE NO_WARRANTY"
    ),
    LicenseRule("PSF-2.0", "permissive", "PSF_PARTIES ... PSF_END"),
    LicenseRule("BSL-1.0", "permissive", "BOOST_GRANT"),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_START} BSD_ADVERTS BSD_ENDORSE NO_WARRANTY",
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD_START} BSD_ENDORSE NO_WARRANTY"),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD_START} NO_WARRANTY"),
    LicenseRule("MIT-0", "permissive", "RIGHTS_RESERVED? MIT_GRANT NO_WARRANTY"),
    LicenseRule("MIT", "permissive", "RIGHTS_RESERVED? MIT_GRANT MIT_NOTICE?"),
    LicenseRule("ISC", "permissive", "RIGHTS_RESERVED? ISC_GRANT ISC_NOTICE"),
    LicenseRule("0BSD", "permissive", "RIGHTS_RESERVED? ISC_GRANT NO_WARRANTY"),
    LicenseRule(
        "Zlib", "permissive", "ZLIB_GRANT ZLIB_ORIGIN ZLIB_ALTERED ZLIB_NOTICE"
    ),
    LicenseRule("Unlicense", "public-domain", "UNLICENSE_GRANT PUBLIC_DOMAIN"),
)

_STANDALONE_RULES = (
    LicenseRule("LicenseRef-public-domain", "public-domain", "PUBLIC_DOMAIN"),
    LicenseRule("LicenseRef-all-rights-reserved", "proprietary", "RIGHTS_RESERVED"),
)


def _build_version_pattern(version: str) -> str:
    """Build a regex for the version after a license name, allowing common filler words."""
    filler_pattern = (
        r"(?: (?:software|license|[al]?gpl|as published by the free software foundation"
        r"|either|version|v)){0,6}"
    )
    major, minor = version.split(".")
    number_pattern = rf"{major}(?:\.0)?" if minor == "0" else rf"{major}\.{minor}"
    return rf"{filler_pattern} ?v?{number_pattern}(?![.\d])"


def _build_name_rules() -> tuple[list[SentencePattern], list[LicenseRule]]:
    sentences, rules = [], []
    for family, category, versions, pattern in FAMILIES:
        for version in versions.split():
            name = f"{family}-{version}"
            sentences.append(
                SentencePattern(
                    name, pattern + _build_version_pattern(version), name=True
                )
            )
            if family in _GNU_FAMILIES:
                rules.append(
                    LicenseRule(f"{name}-or-later", category, f"{name} OR_LATER")
                )
                rules.append(LicenseRule(f"{name}-only", category, name))
            else:
                rules.append(LicenseRule(name, category, name))
        sentences.append(SentencePattern(family, pattern + r"\b", name=True))
        rules.append(LicenseRule(family, category, family))
    return sentences, rules


def _build_gnu_title_rules() -> tuple[list[SentencePattern], list[LicenseRule]]:
    """Build the title patterns and rules for full GNU license texts.

    A match also consumes any other licenses the text mentions and the sample notice in its
    appendix, so they are not reported separately.
    """
    sentences, rules = [], []
    for name, category, title, end_marker in GNU_TEXTS:
        sentences.append(
            SentencePattern(f"{name}_TITLE", r"(?<!the )\bgnu " + re.escape(title))
        )
        rules.append(
            LicenseRule(
                f"{name}-only", category, f"{name}_TITLE ... {end_marker} {_APPENDIX}"
            )
        )
        rules.append(
            LicenseRule(f"{name}-only", category, f"{name}_TITLE ... {end_marker}")
        )
    return sentences, rules


_NAMES, _NAME_RULES = _build_name_rules()
_TITLES, _TITLE_RULES = _build_gnu_title_rules()
SENTENCES = (*CLAUSES, *_NAMES, *BOUNDARY_MARKERS, *_TITLES)
RULES = (*_TITLE_RULES, *_FULL_TEXT_RULES, *_NAME_RULES, *_STANDALONE_RULES)

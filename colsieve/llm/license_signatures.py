"""Hand-written signatures for detecting licenses and terms of use.

Patterns match whole words in text that has been normalized to lowercase words separated by single
spaces: "GPL-2.0+" becomes "gpl 2 0". Each rule is a (label, keywords, pattern) tuple, and every
match must contain at least one of the keywords. Tiers are listed in descending priority.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Signature:
    """A detection rule for ``label``, or for a known false positive if ``label`` is None.

    ``priority`` ranges from 0 to 100 and is also the confidence in percent. A ``pinned`` signature
    is reported even when another match overlaps it.
    """

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    pinned: bool = False


def _build_tier(
    priority: int, *rules: tuple[str | None, str, str], pinned: bool = False
):
    return [
        Signature(label, tuple(keywords.split()), pattern, priority, pinned)
        for label, keywords, pattern in rules
    ]


_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(?:version |ver |v |v)?"
_GRANT = (
    "(?:licen[sc]ed|released|distributed|published|available|provided) under "
    "(?:the terms of )?(?:the |an? )?"
)
_BY_FSF = f"{_LICENSE} as published by the free software foundation (?:either )?version"
_CC = "creative commons attribution"
_CC_VERSION = "(?: [1-4] [05])?"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_LICENSE_NAME = f"(?:gnu )?(?:[al]?gpl(?:v[23])?|mit|bsd|apache|mpl|creative commons)(?: {_LICENSE})?"

# Negations and other uses of the same words that do not declare a license.
_FALSE_POSITIVES = _build_tier(
    100,
    (None, "under", f"(?:not|never|no longer) {_GRANT}{_LICENSE_NAME}"),
    (
        None,
        "compatible incompatible",
        f"(?:in)?compatible with (?:the )?{_LICENSE_NAME}",
    ),
    (None, "compatible incompatible", f"{_LICENSE_NAME} (?:in)?compatible"),
    (None, "unlike", f"unlike (?:the )?{_LICENSE_NAME}"),
    (None, "domain", "not (?:yet )?(?:in|part of) the public domain"),
    (None, "domain", "public domain (?:names?|suffix|registry)"),
)

# Excerpts from license texts and their standard notices.
_LICENSE_TEXTS = _build_tier(
    95,
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of "
        "this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions "
        "of the software",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "hereby",
        "with or without fee is hereby granted provided that the above copyright notice",
    ),
    (
        "0bsd",
        "hereby",
        "with or without fee is hereby granted the software is provided as is",
    ),
    (
        "hpnd",
        "supporting",
        "both that copyright notice and this permission notice appear in supporting "
        "documentation",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification "
        "are permitted",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may (?:not )?be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted by this "
        "license",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "boost-1",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining a copy of "
        "the software",
    ),
    (
        "apache-2",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor "
        "license agreements",
    ),
    (
        "apache-2",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-1.1",
        "apache",
        "products derived from this software may not be called apache",
    ),
    ("gpl-1", "gnu", f"gnu general public {_BY_FSF} 1"),
    ("gpl-2", "gnu", f"gnu general public {_BY_FSF} 2"),
    ("gpl-3", "gnu", f"gnu general public {_BY_FSF} 3"),
    (
        "gpl-3",
        "copyleft",
        "the gnu general public license is a free copyleft license for software",
    ),
    ("lgpl-2", "gnu", f"gnu library general public {_BY_FSF} 2"),
    ("lgpl-2.1", "lesser", f"gnu lesser general public {_BY_FSF} 2 1"),
    ("lgpl-3", "lesser", f"gnu lesser general public {_BY_FSF} 3"),
    ("agpl-3", "affero", f"gnu affero general public {_BY_FSF} 3"),
    (
        "agpl-3",
        "remotely",
        "all users interacting with it remotely through a computer network",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "fsf-all-permissive",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsf-unlimited",
        "unlimited",
        "the free software foundation gives unlimited permission to copy",
    ),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("cddl", "cddl", "cddl header (?:start|end)"),
    ("artistic", "semblance", "maintains some semblance of artistic control"),
    (
        "perl",
        "perl",
        "under the same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself",
    ),
    (
        "python-2",
        "psf",
        "this license agreement is between the python software foundation psf",
    ),
    (
        "openssl",
        "openssl",
        "includes software developed by the openssl project for use in the openssl toolkit",
    ),
    ("php-3", "php", "this product includes php software freely available from"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "ofl-1.1",
        "font",
        "free of charge to any person obtaining a copy of the font software",
    ),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("wtfpl", "fuck", f"do what the fuck you want to public {_LICENSE}"),
    (
        "cc0",
        "waived",
        "(?:has|have) waived all copyright and related or neighbou?ring rights",
    ),
    (
        "public-domain",
        "restrictions",
        "identified as being free of known restrictions under copyright law",
    ),
    (
        "commons-clause",
        "sell",
        "the license does not grant to you the right to sell the software",
    ),
    (
        "elastic-2",
        "hosted",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "ogl-uk",
        "sector",
        "contains public sector information licensed under the open government licence",
    ),
)

# URLs of license texts.
_LICENSE_URLS = _build_tier(
    90,
    ("cc-by", "creativecommons", "creativecommons org licenses by [1-4] [015]"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    (
        "cc-by-nc-nd",
        "creativecommons",
        "creativecommons org licenses by (?:nc nd|nd nc)",
    ),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    (
        "public-domain",
        "creativecommons",
        "creativecommons org (?:publicdomain mark|licenses publicdomain)",
    ),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mit", "mit", "mit license org"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl", "gnu", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3", "gnu", "gnu org licenses lgpl 3 0"),
    ("agpl-3", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("epl-2", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("boost-1", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("ofl-1.1", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("odbl-1", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1", "opendatacommons", "opendatacommons org licenses pddl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("lppl", "lppl", "latex project org lppl"),
    ("artistic-2", "perlfoundation", "perlfoundation org artistic license 2 ?0"),
    ("blue-oak-1", "blueoakcouncil", "blueoakcouncil org license 1 0 0"),
)

# The three most common notices, reported even when another match overlaps them.
_PLAIN_NOTICES = _build_tier(
    80,
    ("mit", "mit", "under the mit license"),
    ("apache-2", "apache", "apache license version 2"),
    ("cc-by-nc", "cc", "cc by nc"),
    pinned=True,
)

# License names and SPDX identifiers that specify a version or variant.
_EXACT_NAMES = _build_tier(
    80,
    (
        "mit",
        "mit expat",
        f"{_GRANT}(?:mit|expat)(?: {_LICENSE})?(?! 0 | no attribution )",
    ),
    ("mit", "spdx", "spdx license identifier mit(?! 0 )"),
    ("mit-0", "mit", f"mit no attribution|mit 0 {_LICENSE}|identifier mit 0"),
    ("isc", "isc", f"(?:spdx license identifier |{_GRANT})isc"),
    ("apache-2", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2"),
    (
        "apache-2",
        "apache",
        f"(?:{_LICENSE} (?:identifier )?|{_GRANT})apache {_VERSION_PREFIX}2|apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}",
    ),
    ("apache-2", "asl alv2", "asl 2 0|alv2"),
    (
        "apache-1.1",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1|identifier apache 1 1",
    ),
    ("0bsd", "0bsd bsd", "0bsd|zero clause bsd|bsd zero clause"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    ("bsd-2-clause-patent", "bsd", "bsd (?:2 clause )?(?:plus )?patent"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {_LICENSE}",
    ),
    ("gpl-1", "gnu", f"gnu general public {_LICENSE} (?:gpl )?{_VERSION_PREFIX}1"),
    ("gpl-2", "gnu", f"gnu (?:general )?public {_LICENSE} (?:gpl )?{_VERSION_PREFIX}2"),
    ("gpl-2", "gnu", f"version 2 of the gnu general public {_LICENSE}"),
    ("gpl-2", "gpl gpl2 gplv2", f"gpl {_VERSION_PREFIX}2|gplv?2"),
    ("gpl-3", "gnu", f"gnu (?:general )?public {_LICENSE} (?:gpl )?{_VERSION_PREFIX}3"),
    ("gpl-3", "gnu", f"version 3 of the gnu general public {_LICENSE}"),
    ("gpl-3", "gpl gpl3 gplv3", f"gpl {_VERSION_PREFIX}3|gplv?3"),
    ("lgpl-2", "gnu", f"gnu library general public {_LICENSE} {_VERSION_PREFIX}2"),
    ("lgpl-2", "lgpl lgpl2 lgplv2", f"lgpl {_VERSION_PREFIX}2|lgplv?2"),
    (
        "lgpl-2.1",
        "lesser",
        f"lesser general public {_LICENSE} (?:lgpl )?{_VERSION_PREFIX}2 1",
    ),
    ("lgpl-2.1", "lgpl lgpl2 lgplv2", f"(?:lgpl {_VERSION_PREFIX}2|lgplv?2) 1"),
    (
        "lgpl-3",
        "lesser",
        f"lesser general public {_LICENSE} (?:lgpl )?{_VERSION_PREFIX}3",
    ),
    ("lgpl-3", "lgpl lgpl3 lgplv3", f"lgpl {_VERSION_PREFIX}3|lgplv?3"),
    (
        "agpl-1",
        "affero agpl",
        f"(?:affero general public {_LICENSE}|agpl) {_VERSION_PREFIX}1",
    ),
    (
        "agpl-3",
        "affero",
        f"affero (?:general public {_LICENSE}|gpl) (?:agpl )?{_VERSION_PREFIX}3",
    ),
    ("agpl-3", "agpl agpl3 agplv3", f"agpl {_VERSION_PREFIX}3|agplv?3"),
    (
        "gfdl-1.1",
        "gnu gfdl",
        f"(?:gnu free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 1",
    ),
    (
        "gfdl-1.2",
        "gnu gfdl",
        f"(?:gnu free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "gnu gfdl",
        f"(?:gnu free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 3",
    ),
    ("mpl-1", "mozilla mpl", f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 0"),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    ("mpl-2", "mozilla mpl", f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2"),
    ("epl-1", "eclipse epl", f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}1 0"),
    ("epl-2", "eclipse epl", f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}2 0"),
    ("cddl-1", "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    (
        "eupl-1.1",
        "union eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        "union eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 2",
    ),
    ("artistic-1", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0"),
    ("artistic-2", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    ("afl-3", "academic afl", f"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}3 0"),
    ("osl-3", "software osl", f"(?:open software {_LICENSE}|osl) {_VERSION_PREFIX}3 0"),
    (
        "ecl-2",
        "educational ecl",
        f"(?:educational community {_LICENSE}|ecl) {_VERSION_PREFIX}2 0",
    ),
    ("cecill-2", "cecill", f"cecill {_VERSION_PREFIX}2"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("boost-1", "boost bsl", f"boost software {_LICENSE}|bsl 1 0"),
    (
        "python-2",
        "python psf",
        f"python software foundation {_LICENSE}|psf (?:{_LICENSE}|2 0)",
    ),
    (
        "php-3",
        "php",
        f"php {_LICENSE} {_VERSION_PREFIX}3|version 3 01? of the php {_LICENSE}",
    ),
    ("zpl-2", "zope zpl", f"(?:zope public {_LICENSE}|zpl) {_VERSION_PREFIX}2"),
    ("upl-1", "permissive upl", f"universal permissive {_LICENSE}|upl 1 0"),
    (
        "mulan-2",
        "mulan mulanpsl",
        f"mulan ?psl {_VERSION_PREFIX}2|mulan permissive software {_LICENSE} {_VERSION_PREFIX}2",
    ),
    ("blue-oak-1", "oak blueoak", f"blue oak model {_LICENSE}|blueoak 1 0 0"),
    ("ofl-1.1", "font ofl", f"(?:open font {_LICENSE}|ofl) {_VERSION_PREFIX}1 1"),
    ("sspl-1", "server sspl", f"server side public {_LICENSE}|sspl {_VERSION_PREFIX}1"),
    ("busl-1.1", "business busl", f"business source {_LICENSE}|busl 1 1"),
    ("elastic-2", "elastic elv2", f"elastic {_LICENSE} {_VERSION_PREFIX}2|elv2"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("cc-by", "cc", f"cc by (?:[1-4] [05]|{_LICENSE})"),
    ("cc-by", "commons", f"{_CC}{_CC_VERSION}"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-sa", "attribution", f"(?:creative commons )?attribution {_SA}"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nd", "attribution", f"(?:creative commons )?attribution {_ND}"),
    ("cc-by-nc", "attribution", f"(?:creative commons )?attribution {_NC}"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-sa", "attribution", f"(?:creative commons )?attribution {_NC} {_SA}"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-nd", "attribution", f"(?:creative commons )?attribution {_NC} {_ND}"),
    (
        "cc-by",
        "commons",
        "creative commons (?:namensnennung|reconocimiento|atribución|paternité)",
    ),
    (
        "cc-by-sa",
        "namensnennung",
        "(?:creative commons )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        "(?:creative commons )?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-nd",
        "namensnennung",
        "(?:creative commons )?namensnennung keine ?bearbeitung(?:en)?",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "(?:creative commons )?attribution pas d[ ’]utilisation commerciale",
    ),
    (
        "cc-by-sa",
        "reconocimiento atribución",
        "(?:creative commons )?(?:reconocimiento|atribución) compartir ?igual",
    ),
    (
        "cc-by-nc",
        "reconocimiento atribución",
        "(?:creative commons )?(?:reconocimiento|atribución) no ?comercial",
    ),
    ("cc0", "cc0 commons", "cc0|creative commons zero"),
    ("odbl-1", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by-1", "commons odc", f"open data commons attribution {_LICENSE}|odc by"),
    (
        "pddl-1",
        "dedication pddl",
        f"public domain dedication (?:and )?{_LICENSE}|pddl 1 0",
    ),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {_LICENSE} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:community data {_LICENSE} agreement|cdla) sharing",
    ),
    (
        "ogl-uk",
        "licence ogl",
        f"open government licence {_VERSION_PREFIX}[123] 0|ogl uk",
    ),
    ("ogl-canada", "canada", f"(?:open government {_LICENSE}|ogl) canada"),
    ("etalab", "ouverte etalab", "licence ouverte|etalab 2 0"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    (
        "openrail",
        "openrail rail",
        "(?:creativeml|bigscience|bigcode) open ?rail|openrail m",
    ),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc (?:runtime library )?exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
)

# License names that do not specify a version.
_FAMILY_NAMES = _build_tier(
    60,
    (
        "mit",
        "mit expat",
        f"(?:mit|expat)(?: style)? {_LICENSE}d?|licen(?:se|ce|cia) mit(?! 0 )",
    ),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}|{_LICENSE} isc"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?|{_GRANT}bsd"),
    ("gpl", "gnu", f"gnu (?:general )?public {_LICENSE}|gnu gpl"),
    ("gpl", "gpl", f"{_GRANT}gpl|gpl {_LICENSE}d?"),
    (
        "gpl",
        "gnu",
        "licence publique générale (?:de )?gnu|licencia pública general (?:de )?gnu",
    ),
    (
        "lgpl",
        "lesser library lgpl",
        f"(?:lesser|library) general public {_LICENSE}|lgpl",
    ),
    ("agpl", "affero agpl", f"affero (?:general public {_LICENSE}|gpl)|agpl"),
    ("gfdl", "gnu gfdl", f"gnu free documentation {_LICENSE}|gnu fdl|gfdl"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl", "license licence", f"common public {_LICENSE}"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    (
        "cddl",
        "distribution cddl",
        f"common development and distribution {_LICENSE}|cddl",
    ),
    ("eupl", "union eupl", f"european union public {_LICENSE}|eupl"),
    ("cecill", "cecill", "cecill"),
    ("artistic", "artistic", f"(?:{_GRANT}|perl )artistic {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("ms-pl", "microsoft ms", f"microsoft public {_LICENSE}|ms pl"),
    ("ms-rl", "reciprocal ms", f"microsoft reciprocal {_LICENSE}|ms rl"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("qpl", "q qpl", f"q public {_LICENSE}|qpl 1 0"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("lppl", "latex lppl", f"latex project public {_LICENSE}|lppl"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}|identifier zlib"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}|same terms as ruby"),
    ("vim", "vim", f"vim {_LICENSE}|same terms as vim"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document|software and document) (?:notice and )?{_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("unlicense", "unlicense", "(?:the|identifier) unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer beerware", f"beer ?ware {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("commons-clause", "commons", f"commons clause (?:{_LICENSE}|restriction)"),
    ("cern-ohl", "cern", f"cern (?:open hardware {_LICENSE}|ohl)"),
    ("ofl", "font sil", f"open font {_LICENSE}|sil ofl"),
    ("free-art", "art", f"free art {_LICENSE}|licence art libre"),
    ("open-publication", "publication", f"open publication {_LICENSE}"),
    ("open-game", "game gaming", f"open gam(?:e|ing) {_LICENSE}"),
    (
        "creative-commons",
        "commons",
        f"creative commons (?:{_LICENSE}|lizenz)|licen(?:ce|cia) creative commons",
    ),
    (
        "public-domain",
        "domain",
        "(?:dedicated|released|placed|is|are) (?:to|into|in) the public domain",
    ),
    (
        "us-government-work",
        "government",
        "work of the (?:u s|us|united states) (?:federal )?government",
    ),
)

# Statements that reserve rights without naming a license.
_RIGHTS_RESERVED = _build_tier(
    40,
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[éÉe]serv[éÉe]s"),
    (
        "all-rights-reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "no-reproduction",
        "reproduced",
        "no part of this (?:publication|book|work|document|website) may be reproduced",
    ),
    (
        "no-reproduction",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "no-reproduction",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction|distribution)(?: [a-z]+){0,8} prohibited",
    ),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is (?:strictly )?prohibited",
    ),
    (
        "research-only",
        "research academic",
        "for (?:academic|research) (?:use|purposes) only",
    ),
    (
        "no-training",
        "train training",
        "(?:may|must) not be used (?:to train|for training)(?: [a-z]+){0,3} models?",
    ),
    (
        "no-training",
        "mining",
        "(?:including those for|rights? (?:to|for)) text and data mining",
    ),
)

SIGNATURES = (
    *_FALSE_POSITIVES,
    *_LICENSE_TEXTS,
    *_LICENSE_URLS,
    *_PLAIN_NOTICES,
    *_EXACT_NAMES,
    *_FAMILY_NAMES,
    *_RIGHTS_RESERVED,
)

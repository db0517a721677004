"""License detection signatures: names, abbreviations, URLs and characteristic phrases.

Patterns match whole words of the normalized text, in which A-Z are lowercased and every run of ASCII punctuation
and whitespace is collapsed to a single space. For example, `GPL-2.0+` normalizes to `gpl 2 0`.
"""

from typing import NamedTuple


class Signature(NamedTuple):
    """A pattern that indicates the license `label`.

    Attributes:
        label: The license label reported for a match.
        priority: From 1 to 100. Resolves overlapping matches and doubles as the match confidence in percent.
        keywords: Prefilter words. The pattern only runs on texts that contain one, so every match must include one.
        pattern: A Java regular expression that matches a bounded number of consecutive words.
    """

    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: str


def _build_signatures(priority: int, *rows: tuple[str, str, str]) -> list[Signature]:
    return [
        Signature(label, priority, tuple(keywords.split()), pattern)
        for label, keywords, pattern in rows
    ]


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:v ?|ver |version )?"
_GPL = f"general public {_LICENSE}"
_BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
_CC = "creative commons attribution"
_CC_URL = "creativecommons org licenses"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_OSI_URL = "opensource org licenses?"
_SPDX = f"spdx {_LICENSE} identifier"

# Plain names of the three best-known license families.
FAMILY_NAMES = _build_signatures(
    50,
    ("mit", "license", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "general", "general public license"),
)

# Generic statements that do not name a specific license.
_VAGUE_STATEMENTS = _build_signatures(
    20,
    ("copyright", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9]{2}"),
    ("copyright", "©", "© (?:19|20)[0-9]{2}"),
    ("creative-commons", "commons", f"creative commons {_LICENSE}s?"),
    ("dual-licensed", "dual dually", f"dual(?:ly)? {_LICENSE}d"),
    ("open-source", "source", f"open source {_LICENSE}"),
    ("open-source", "software", f"free software {_LICENSE}"),
    (
        "see-license-file",
        "see",
        f"see (?:the )?(?:file )?(?:{_LICENSE}|copying) (?:file|txt|md)",
    ),
    ("see-license-file", "found", f"can be found in the {_LICENSE} file"),
    ("public-domain", "domain", "public domain"),
)

# Rights-reserved notices and usage restrictions.
_RESTRICTIONS = _build_signatures(
    35,
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[eé]serv[eé]s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction) (?:[^ ]+ ){0,8}prohibited",
    ),
    ("proprietary", "reproduced", "no part of this [^ ]+ may be reproduced"),
    (
        "proprietary",
        "written",
        "without (?:the )?(?:prior|express) written (?:permission|consent) of",
    ),
    ("proprietary", "redistributed", "may not be (?:[^ ]+ ){0,4}redistributed"),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not (?:be used )?for commercial (?:use|purposes)",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "no-model-training",
        "train training",
        "not be used (?:to train|for training) (?:ai|machine learning)",
    ),
    (
        "no-model-training",
        "mining",
        "text and data mining (?:[^ ]+ ){0,4}(?:reserved|prohibited)",
    ),
)

# Unversioned license names and abbreviations.
_NAMES = _build_signatures(
    50,
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("agpl", "affero", f"(?:gnu )?affero (?:{_GPL}|gpl)"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("apache", "apache", f"apache (?:licence|software {_LICENSE})"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("artistic", "artistic", f"(?:perl|under the) artistic {_LICENSE}"),
    ("beerware", "beerware beer", f"beer ?ware {_LICENSE}"),
    ("blueoak", "oak", f"blue oak model {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("bsl", "boost", f"boost software {_LICENSE}"),
    ("busl", "business", f"business source {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("cdla", "community", f"community data {_LICENSE} agreement"),
    ("cecill", "cecill", f"cecill (?:[bc] )?{_LICENSE}|licence cecill"),
    ("commons-clause", "clause", f"commons clause {_LICENSE} condition"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("cpl", "common", f"common public {_LICENSE}"),
    ("cpol", "project", f"code project open {_LICENSE}"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("erlpl", "erlang", f"erlang public {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("fal", "art", f"free art {_LICENSE}|licence art libre"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {_LICENSE}"),
    ("gfdl", "gfdl fdl", "gfdl|gnu fdl"),
    ("gpl", "general", "general public licence"),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?|under the gpl"),
    ("gpl", "publique", "licence publique g[eé]n[eé]rale"),
    ("gpl", "licencia", "licencia p[uú]blica general"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("hpnd", "historical", "historical permission notice and disclaimer"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("lgpl", "lesser library", f"(?:gnu )?(?:lesser|library) (?:{_GPL}|gpl)"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("mit", "licence licensed licenced", "mit licen(?:ce|[cs]ed)"),
    ("mit", "expat x11 style", f"(?:expat|x11|mit style) {_LICENSE}"),
    ("mit", "licencia", "licencia mit"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("odbl", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("openrail", "openrail rail", "openrail|open rail m"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    (
        "polyform",
        "polyform",
        f"polyform (?:{_NC}|shield|strict|small business|free trial)",
    ),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("qpl", "q", f"q public {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("sspl", "server", f"server side public {_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("unlicense", "unlicense", "unlicense"),
    ("upl", "universal", f"universal permissive {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:and document )?(?:notice and )?{_LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
)

# Names with a version or variant. At equal priority the longer match wins, so `cc by nc sa` suppresses `cc by nc`.
_VARIANTS = _build_signatures(
    70,
    ("0bsd", "0bsd zero", "0bsd|zero clause bsd|bsd zero clause"),
    (
        "afl-3.0",
        "academic afl",
        f"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}3 0",
    ),
    ("agpl-3.0", "affero", f"affero {_GPL} {_BY_FSF}{_VERSION_PREFIX}3"),
    ("agpl-3.0", "agpl agplv3 agpl3", f"agpl {_VERSION_PREFIX}3|agplv?3"),
    (
        "apache-1.1",
        "apache",
        f"apache (?:software )?(?:{_LICENSE} )?{_VERSION_PREFIX}1 1",
    ),
    ("apache-2.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2"),
    (
        "apache-2.0",
        "apache",
        f"apache {_VERSION_PREFIX}2 (?:0 )?{_LICENSE}d?|under (?:the )?apache {_VERSION_PREFIX}2",
    ),
    ("artistic-1.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "simplified freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {_LICENSE}",
    ),
    ("bsl-1.0", "boost", f"boost software {_LICENSE} {_VERSION_PREFIX}1 0"),
    (
        "busl-1.1",
        "business busl",
        f"(?:business source {_LICENSE}|busl) {_VERSION_PREFIX}1 1",
    ),
    ("cc-by", "cc", "cc by"),
    ("cc-by", "attribution", _CC),
    (
        "cc-by",
        "namensnennung paternité atribución",
        "creative commons (?:namensnennung|paternité|atribución)",
    ),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc", "attribution", f"{_CC} {_NC}"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-nd", "attribution", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-sa", "attribution", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nd", "attribution", f"{_CC} {_ND}"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-sa", "attribution", f"{_CC} {_SA}"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain)?"),
    ("cc0-1.0", "zero", "(?:creative commons|cc) zero"),
    (
        "cddl-1.0",
        "cddl distribution",
        f"(?:cddl|common development and distribution {_LICENSE}) {_VERSION_PREFIX}1 0",
    ),
    (
        "cddl-1.1",
        "cddl distribution",
        f"(?:cddl|common development and distribution {_LICENSE}) {_VERSION_PREFIX}1 1",
    ),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {_LICENSE} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:cdla|community data {_LICENSE} agreement) sharing",
    ),
    (
        "ecl-2.0",
        "educational",
        f"educational community {_LICENSE} {_VERSION_PREFIX}2 0",
    ),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2"),
    (
        "epl-1.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}1 0",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}2 0",
    ),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.2",
        "documentation gfdl",
        f"(?:free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation gfdl",
        f"(?:free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 3",
    ),
    ("gpl-1.0", "general", f"{_GPL} {_BY_FSF}(?:v ?|version )1"),
    ("gpl-2.0", "general", f"{_GPL} {_BY_FSF}{_VERSION_PREFIX}2"),
    ("gpl-2.0", "general", f"version 2 of the gnu {_GPL}"),
    ("gpl-2.0", "gpl gplv2 gpl2", f"gpl {_VERSION_PREFIX}2|gplv?2"),
    ("gpl-3.0", "general", f"{_GPL} {_BY_FSF}{_VERSION_PREFIX}3"),
    ("gpl-3.0", "general", f"version 3 of the gnu {_GPL}"),
    ("gpl-3.0", "gpl gplv3 gpl3", f"gpl {_VERSION_PREFIX}3|gplv?3"),
    (
        "lgpl-2.0",
        "lesser library",
        f"(?:lesser|library) {_GPL} {_BY_FSF}{_VERSION_PREFIX}2",
    ),
    ("lgpl-2.0", "lgpl lgplv2 lgpl2", f"lgpl {_VERSION_PREFIX}2|lgplv?2"),
    ("lgpl-2.1", "lesser", f"lesser {_GPL} {_BY_FSF}{_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgpl lgplv2 lgpl2", f"lgpl {_VERSION_PREFIX}2 1|lgplv?2 1"),
    ("lgpl-3.0", "lesser", f"lesser {_GPL} {_BY_FSF}{_VERSION_PREFIX}3"),
    ("lgpl-3.0", "lgpl lgplv3 lgpl3", f"lgpl {_VERSION_PREFIX}3|lgplv?3"),
    (
        "lppl-1.3",
        "latex lppl",
        f"(?:latex project public {_LICENSE}|lppl) (?:either )?{_VERSION_PREFIX}1 3[abc]?",
    ),
    ("mit-0", "attribution", "mit no attribution"),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    ("mpl-2.0", "mozilla mpl", f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2"),
    (
        "odbl-1.0",
        "database odbl",
        f"(?:open database {_LICENSE}|odbl) {_VERSION_PREFIX}1 0",
    ),
    ("ofl-1.1", "font ofl", f"(?:open font {_LICENSE}|ofl) {_VERSION_PREFIX}1 1"),
    ("ogl-3.0", "government", f"open government {_LICENSE} {_VERSION_PREFIX}3"),
    (
        "osl-3.0",
        "software osl",
        f"(?:open software {_LICENSE}|osl) {_VERSION_PREFIX}3 0",
    ),
    (
        "php-3.01",
        "php",
        f"version 3 01 of the php {_LICENSE}|php {_LICENSE} {_VERSION_PREFIX}3 01",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("zpl-2.1", "zope zpl", f"(?:zope public {_LICENSE}|zpl) {_VERSION_PREFIX}2 1"),
)

# Phrases from the license texts themselves.
_LICENSE_PHRASES = _build_signatures(
    80,
    (
        "apache-2.0",
        "apache",
        f"{_LICENSE}d to the apache software foundation asf under one or more contributor",
    ),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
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
        "bsl-1.0",
        "organization",
        "permission is hereby granted free of charge to any person or organization",
    ),
    ("classpath-exception", "classpath", "classpath exception"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("perl", "perl", "under the same terms as perl itself"),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

# URLs where the licenses are published.
_LICENSE_URLS = _build_signatures(
    90,
    ("agpl", "gnu", "gnu org licenses agpl"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("bsd-2-clause", "opensource", f"{_OSI_URL} bsd 2 clause"),
    ("bsd-3-clause", "opensource", f"{_OSI_URL} bsd 3 clause"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("cc-by", "creativecommons", f"{_CC_URL} by"),
    ("cc-by-nc", "creativecommons", f"{_CC_URL} by nc"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_URL} by nc nd"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_URL} by nc sa"),
    ("cc-by-nd", "creativecommons", f"{_CC_URL} by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_URL} by sa"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("isc", "opensource", f"{_OSI_URL} isc"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("mit", "opensource", f"{_OSI_URL} mit"),
    ("mpl-2.0", "mozilla", "mozilla org mpl 2 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
)

# Machine-readable SPDX tags.
_SPDX_TAGS = _build_signatures(
    100,
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("bsl-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("cc0-1.0", "spdx", f"{_SPDX} cc0 1 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
)

SIGNATURES = (
    *_SPDX_TAGS,
    *_LICENSE_URLS,
    *_LICENSE_PHRASES,
    *_VARIANTS,
    *FAMILY_NAMES,
    *_NAMES,
    *_RESTRICTIONS,
    *_VAGUE_STATEMENTS,
)

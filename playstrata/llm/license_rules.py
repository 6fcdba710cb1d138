"""License detection rules, derived from public license names, URLs, identifiers and text.

Patterns match whole words in text normalized to lowercase words separated by single spaces, so "GPL-2.0"
becomes ``gpl 2 0`` and "gnu.org/licenses" becomes ``gnu org licenses``. Angle brackets mark the rule's
keyword. Every match contains it, so it serves as a prefilter before the pattern is evaluated.
"""

import re
from typing import NamedTuple

# Priorities in ascending order, from a weak hint to a match that identifies the exact variant or version.
HINT, NAME, WORDING, VARIANT = PRIORITIES = (1, 2, 3, 4)


class Rule(NamedTuple):
    """A regex rule for one ``label``. If rules of equal priority match the same span, the first takes precedence."""

    label: str
    priority: int
    keyword: str
    pattern: str


def build_rules(priority: int, patterns_by_label: dict[str, list[str]]) -> list[Rule]:
    """Build rules with the given priority from patterns that mark their keyword in angle brackets."""
    return [
        Rule(
            label,
            priority,
            re.search(r"<(\w+)>", pattern)[1],
            re.sub(r"<(\w+)>", r"\1", pattern),
        )
        for label, patterns in patterns_by_label.items()
        for pattern in patterns
    ]


def _version(major: int, minor: int = 0) -> str:
    return f"(?:version |v |v)?{major}" + (f" {minor}" if minor else "(?: 0)?")


_LICENSE = "licen[cs]e"
_FSF = "(?:as published by the free software foundation (?:either )?)?"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"

# Match the four most common licenses by their unversioned names.
BASE_RULES = build_rules(
    NAME,
    {
        "gpl": ["<gnu> general public license"],
        "apache": ["<apache> license"],
        "cc-by": ["<cc> by"],
        "mit": ["mit <license>"],
    },
)

_VARIANTS = {
    "gpl-1.0": [
        f"<gnu> general public {_LICENSE} {_FSF}{_version(1)}",
        f"<gpl> {_version(1)}",
    ],
    "gpl-2.0": [
        f"<gnu> general public {_LICENSE} {_FSF}{_version(2)}",
        f"<gpl> {_version(2)}",
        "<gplv2>",
    ],
    "gpl-3.0": [
        f"<gnu> general public {_LICENSE} {_FSF}{_version(3)}",
        f"<gpl> {_version(3)}",
        "<gplv3>",
    ],
    "lgpl-2.1": [
        f"<lesser> general public {_LICENSE} {_FSF}{_version(2, 1)}",
        f"<lgpl> {_version(2, 1)}",
    ],
    "lgpl-2.0": [
        f"<gnu> library general public {_LICENSE} {_FSF}{_version(2)}",
        "<lgpl> v?2 0",
    ],
    "lgpl-3.0": [
        f"<lesser> general public {_LICENSE} {_FSF}{_version(3)}",
        f"<lgpl> {_version(3)}",
        "<lgplv3>",
    ],
    "agpl-3.0": [
        f"<affero> general public {_LICENSE} {_FSF}{_version(3)}",
        f"<agpl> {_version(3)}",
        "<agplv3>",
    ],
    "gfdl-1.2": [
        f"<gnu> free documentation {_LICENSE} {_version(1, 2)}",
        f"<gfdl> {_version(1, 2)}",
    ],
    "gfdl-1.3": [
        f"<gnu> free documentation {_LICENSE} {_version(1, 3)}",
        f"<gfdl> {_version(1, 3)}",
    ],
    "apache-1.1": [f"<apache> (?:software )?(?:{_LICENSE} )?{_version(1, 1)}"],
    "apache-2.0": [
        f"<apache> (?:software )?{_LICENSE} {_version(2)}",
        "<apache> org licenses license 2 0",
        f"(?:{_LICENSE}|identifier|under|under the) <apache> 2 0",
    ],
    "mpl-1.1": [
        f"<mozilla> public {_LICENSE} {_version(1, 1)}",
        f"<mpl> {_version(1, 1)}",
    ],
    "mpl-2.0": [f"<mozilla> public {_LICENSE} {_version(2)}", f"<mpl> {_version(2)}"],
    "epl-1.0": [f"<eclipse> public {_LICENSE} {_version(1)}", "<epl> (?:1 0|v10)"],
    "epl-2.0": [f"<eclipse> public {_LICENSE} {_version(2)}", "<epl> (?:2 0|v20)"],
    "eupl-1.1": [f"<eupl> {_version(1, 1)}"],
    "eupl-1.2": [f"<eupl> {_version(1, 2)}"],
    "cddl-1.0": ["<cddl> (?:version |v)?1 0"],
    "cddl-1.1": [f"<cddl> {_version(1, 1)}"],
    "artistic-1.0": [f"<artistic> (?:{_LICENSE} )?1 0"],
    "artistic-2.0": [f"<artistic> (?:{_LICENSE} )?2 0"],
    "ofl-1.1": [f"open <font> {_LICENSE} {_version(1, 1)}", f"<ofl> {_version(1, 1)}"],
    "0bsd": ["<0bsd>", "zero clause <bsd>", "<bsd> zero clause"],
    "bsd-2-clause": [
        "<bsd> (?:2|two) clause",
        "(?:2|two) clause <bsd>",
        "simplified <bsd>",
        f"<freebsd> {_LICENSE}",
    ],
    "bsd-3-clause": [
        "<bsd> (?:3|three) clause",
        "(?:3|three) clause <bsd>",
        f"(?:new|modified|revised) <bsd> {_LICENSE}",
        "nor the names of its contributors may be used to <endorse> or promote products",
    ],
    "bsd-4-clause": [
        "<bsd> (?:4|four) clause",
        f"original <bsd> {_LICENSE}",
        "all advertising materials <mentioning> features or use of this software",
    ],
    "mit-0": ["mit no <attribution>", f"<spdx> {_LICENSE} identifier mit 0"],
    "cc-by-sa": [
        "<cc> by sa",
        f"<attribution> {_SA}",
        "<creativecommons> org licenses by sa",
    ],
    "cc-by-nd": [
        "<cc> by nd",
        f"<attribution> {_ND}",
        "<creativecommons> org licenses by nd",
    ],
    "cc-by-nc": [
        "<cc> by nc",
        f"<attribution> {_NC}",
        "<creativecommons> org licenses by nc",
        "<namensnennung> nicht ?kommerziell",
        "<attribution> pas d utilisation commerciale",
        "<atribución> no ?comercial",
    ],
    "cc-by-nc-sa": [
        "<cc> by nc sa",
        f"<attribution> {_NC} {_SA}",
        "<creativecommons> org licenses by nc sa",
    ],
    "cc-by-nc-nd": [
        "<cc> by nc nd",
        f"<attribution> {_NC} {_ND}",
        "<creativecommons> org licenses by nc nd",
    ],
    "cecill-b": ["<cecill> b"],
    "cecill-c": ["<cecill> c"],
    "cdla-permissive": [
        "<cdla> permissive",
        f"community data {_LICENSE} agreement <permissive>",
    ],
    "cdla-sharing": [
        "<cdla> sharing",
        f"community data {_LICENSE} <agreement> sharing",
    ],
    "polyform-noncommercial": [f"<polyform> {_NC}"],
    "polyform-shield": ["<polyform> shield"],
    "polyform-small-business": ["<polyform> small business"],
    "classpath-exception": ["<classpath> exception"],
    "llvm-exception": ["<llvm> exceptions?"],
    "gcc-exception": ["<gcc> runtime library exception"],
}

_LICENSE_PHRASES = {
    "mit": [
        "permission is <hereby> granted free of charge to any person obtaining a copy",
        "shall be included in all copies or substantial <portions> of the software",
        "<opensource> org licenses? mit",
        f"<spdx> {_LICENSE} identifier mit",
    ],
    "gpl": [
        "<gnu> org (?:licenses|copyleft) gpl",
        "is a free <copyleft> license for software and other kinds of works",
    ],
    "lgpl": ["<gnu> org (?:licenses|copyleft) (?:lgpl|lesser)"],
    "agpl": [
        "<gnu> org licenses agpl",
        "ensure <cooperation> with the community in the case of network server software",
    ],
    "gfdl": [
        "<gnu> org (?:licenses|copyleft) fdl",
        "with no <invariant> sections (?:with )?no front cover texts",
    ],
    "apache": [
        "licensed to the <apache> software foundation",
        "the <asf> licenses this file to you",
    ],
    "mpl": [
        "if a copy of the <mpl> was not distributed with this file",
        "<mozilla> org mpl",
    ],
    "bsd": [
        "<redistribution> and use in source and binary forms with or without modification",
        "<redistributions> of source code must retain the above copyright notice",
        "<redistributions> in binary form must reproduce the above copyright notice",
    ],
    "isc": [
        "distribute this software for any purpose with or without fee is <hereby> granted provided"
    ],
    "zlib": [
        "the origin of this software must not be <misrepresented>",
        "altered source versions must be <plainly> marked",
    ],
    "boost": [
        "<boost> org license 1 0",
        "any person or organization <obtaining> a copy of the software and accompanying",
    ],
    "unlicense": [
        "free and <unencumbered> software released into the public domain",
        "<unlicense> org",
    ],
    "cc-by": ["<creativecommons> org licenses by"],
    "cc0": [
        "<creativecommons> org publicdomain zero",
        "has <waived> all copyright and related or neighbou?ring rights",
    ],
    "public-domain": [
        "<creativecommons> org publicdomain mark",
        "the author <disclaims> copyright to this source code",
    ],
    "odbl": ["<opendatacommons> org licenses odbl"],
    "odc-by": ["<opendatacommons> org licenses by"],
    "ofl": ["scripts <sil> org ofl", "with reserved <font> names?"],
    "ogl": ["<nationalarchives> gov uk doc open government licence"],
    "json": ["the software shall be used for good not <evil>"],
    "beerware": ["you can buy me a <beer> in return"],
    "postgresql": [
        "for any purpose without fee and without a written agreement is <hereby> granted"
    ],
    "fsf-all-permissive": [
        "are permitted in any medium without <royalty> provided the copyright notice"
    ],
    "proprietary": [
        "<unauthorized> (?:copying|reproduction|distribution)(?: [^ ]+){0,8} is strictly prohibited",
        "no part of this (?:book|publication|work|document) may be <reproduced>",
        "may not be published broadcast rewritten or <redistributed>",
    ],
}

_NAMES = {
    "gpl": [
        "<gnu> general public licence",
        f"<gnu> (?:gpl|public {_LICENSE})",
        "licence publique générale <gnu>",
    ],
    "lgpl": [
        f"<lesser> general public {_LICENSE}",
        f"<gnu> library general public {_LICENSE}",
        "<lgpl>",
    ],
    "agpl": [f"<affero> (?:general public {_LICENSE}|gpl)", "<agpl>"],
    "gfdl": [
        f"<gnu> free documentation {_LICENSE}",
        "<gfdl>",
        "<gnu> lizenz für freie dokumentation",
    ],
    "apache": [
        "<apache> licence",
        f"<apache> software {_LICENSE}",
        "<apache> lizenz",
        "licen(?:ce|cia) <apache>",
    ],
    "mit": [
        "mit <licence>",
        "mit <licensed>",
        f"<expat> {_LICENSE}",
        "<licencia> mit",
        "<licence> mit",
    ],
    "cc-by": [
        "creative <commons> attribution",
        "creative <commons> (?:namensnennung|paternité|reconocimiento)",
    ],
    "cc0": ["<cc0>", "creative <commons> zero"],
    "bsd": [f"<bsd> (?:style )?{_LICENSE}d?"],
    "isc": [f"<isc> {_LICENSE}", f"<spdx> {_LICENSE} identifier isc"],
    "mpl": [f"<mozilla> public {_LICENSE}"],
    "epl": [f"<eclipse> public {_LICENSE}"],
    "edl": [f"<eclipse> distribution {_LICENSE}"],
    "eupl": [f"european <union> public {_LICENSE}", "<eupl>"],
    "cddl": [f"common development and <distribution> {_LICENSE}", "<cddl>"],
    "cpl": ["common public <license>"],
    "ipl": [f"<ibm> public {_LICENSE}"],
    "afl": [f"<academic> free {_LICENSE}"],
    "osl": ["open software <license>"],
    "ecl": [f"<educational> community {_LICENSE}"],
    "upl": [f"universal <permissive> {_LICENSE}"],
    "apsl": [f"<apple> public source {_LICENSE}"],
    "ms-pl": [f"<microsoft> public {_LICENSE}"],
    "ms-rl": [f"microsoft <reciprocal> {_LICENSE}"],
    "artistic": [
        f"(?:perl|under the) <artistic> {_LICENSE}",
        "under the same terms as <perl> itself",
    ],
    "psf": [f"<python> software foundation {_LICENSE}", f"<psf> {_LICENSE}"],
    "php": [f"<php> {_LICENSE}"],
    "ruby": [f"<ruby> {_LICENSE}"],
    "vim": [f"<vim> {_LICENSE}"],
    "openssl": [f"<openssl> {_LICENSE}"],
    "postgresql": [f"<postgresql> {_LICENSE}"],
    "ncsa": [f"<ncsa> open source {_LICENSE}"],
    "x11": [f"<x11> {_LICENSE}"],
    "zlib": [f"<zlib> (?:libpng )?{_LICENSE}"],
    "zpl": [f"<zope> public {_LICENSE}"],
    "boost": [f"<boost> software {_LICENSE}", "<bsl> 1 0"],
    "lppl": [f"<latex> project public {_LICENSE}", "<lppl>"],
    "w3c": [
        f"<w3c> (?:software|document)(?: and document)?(?: notice and)? {_LICENSE}"
    ],
    "unicode": [f"<unicode> (?:inc )?{_LICENSE}"],
    "cecill": ["<cecill>"],
    "mulan": [f"<mulan> (?:psl|permissive software {_LICENSE})", "<mulanpsl>"],
    "blue-oak": [f"blue <oak> model {_LICENSE}"],
    "wtfpl": ["<wtfpl>"],
    "unlicense": ["<unlicense>"],
    "beerware": ["<beerware>", f"<beer> ware {_LICENSE}"],
    "ofl": [f"open <font> {_LICENSE}"],
    "odbl": [f"open <database> {_LICENSE}", "<odbl>"],
    "odc-by": [f"open data <commons> attribution {_LICENSE}", "<odc> by"],
    "pddl": [f"public domain <dedication> and {_LICENSE}"],
    "ogl": [f"open <government> {_LICENSE}"],
    "etalab": ["licence <ouverte>", "<etalab> 2 0"],
    "dl-de": ["<datenlizenz> deutschland"],
    "free-art": ["free art <license>", "<licence> art libre"],
    "cern-ohl": [f"<cern> (?:ohl|open hardware {_LICENSE})"],
    "sspl": [f"<server> side public {_LICENSE}", "<sspl>"],
    "busl": ["business source <license>", "<busl> 1 1"],
    "elastic": [f"<elastic> {_LICENSE}"],
    "commons-clause": ["<commons> clause"],
    "hippocratic": [f"<hippocratic> {_LICENSE}"],
    "openrail": ["<openrail>", "open <rail> m", f"responsible <ai> {_LICENSE}"],
    "gutenberg": [f"project <gutenberg> (?:tm )?{_LICENSE}"],
    "proprietary": [
        f"end user {_LICENSE} <agreement>",
        "<proprietary> and confidential",
    ],
}

_HINTS = {
    "gpl": ["<gpl>"],
    "creative-commons": ["creative <commons>"],
    "public-domain": [
        "(?:released|placed|dedicated) (?:in|into|to) the public <domain>",
        "<gemeinfrei>",
    ],
    "non-commercial": [f"for (?:personal (?:and |or )?)?{_NC} (?:use|purposes) <only>"],
    "copyright": ["<copyright> (?:c |© )?(?:19|20)[0-9][0-9]"],
    "all-rights-reserved": [
        "all rights <reserved>",
        "alle rechte <vorbehalten>",
        "tous droits <réservés>",
        "todos los derechos <reservados>",
        "todos os direitos <reservados>",
        "tutti i diritti <riservati>",
        "alle rechten <voorbehouden>",
    ],
}

RULES = (
    *BASE_RULES,
    *build_rules(VARIANT, _VARIANTS),
    *build_rules(WORDING, _LICENSE_PHRASES),
    *build_rules(NAME, _NAMES),
    *build_rules(HINT, _HINTS),
)

"""Default notice templates for the license scanner."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One variant of a license notice. A match requires all of its ``key_words`` to be aligned.

    Keywords distinguish it from similar notices. The first should be rare, since it is used to locate candidates.
    """

    license: str
    category: str
    key_words: tuple[str, ...]
    text: str


# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "noncommercial", "proprietary")
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

# Standard license headers and grant clauses, and the short statements commonly used in their place.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions"""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License."""
_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version."""
_GFDL_HEADER = """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free
Documentation License, Version {version} or any later version published by the Free Software Foundation"""
_OLD_MPL_HEADER = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License");
you may not use this file except in compliance with the License."""
_EPL_HEADER = """This program and the accompanying materials are made available under the terms of the Eclipse Public
License 2.0"""
_ARTISTIC_PREAMBLE = """The intent of this document is to state the conditions under which a Package may be copied, such
that the Copyright Holder maintains some semblance of artistic control over the development of the package"""
_ZLIB_GRANT = """Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions"""
_BOOST_HEADER = "Distributed under the Boost Software License, Version 1.0."
_MPL_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE = "This is free and unencumbered software released into the public domain."


def _gnu_templates(
    license: str, version: str, published: str, variant: str = ""
) -> list[LicenseTemplate]:
    """Build templates for the short statement, header and full-text title. The license name alone is not a notice."""
    name = f"{variant} General Public License"
    keywords = ("gnu", version, *variant.lower().split())
    return [
        LicenseTemplate(
            license,
            "copyleft",
            (*keywords, "under"),
            f"licensed under the GNU {name}, version {version}",
        ),
        LicenseTemplate(
            license,
            "copyleft",
            keywords,
            _GPL_HEADER.format(name=name, version=version),
        ),
        LicenseTemplate(
            license,
            "copyleft",
            (*keywords, published[-4:]),
            f"GNU {name} Version {version}, {published}",
        ),
    ]


def _creative_commons_templates(
    category: str, code: str, name: str
) -> list[LicenseTemplate]:
    license = f"CC-{code}-4.0"
    long_form = f"licensed under a Creative Commons {name} 4.0 International License"
    return [
        LicenseTemplate(
            license,
            category,
            ("4.0", "cc", *code.lower().split("-")),
            f"Licensed under CC {code} 4.0",
        ),
        LicenseTemplate(
            license, category, ("commons", "4.0", *name.lower().split("-")), long_form
        ),
    ]


def _spdx_template(license: str, category: str) -> LicenseTemplate:
    return LicenseTemplate(
        license,
        category,
        ("spdx", *license.lower().split("-")),
        f"SPDX-License-Identifier: {license}",
    )


_NOTICE_TEMPLATES = (
    LicenseTemplate(
        "MIT", "permissive", ("license", "mit"), "Released under the MIT License"
    ),
    LicenseTemplate("MIT", "permissive", ("permission", "charge"), _MIT_GRANT),
    LicenseTemplate("ISC", "permissive", ("permission", "fee"), _ISC_GRANT),
    LicenseTemplate("BSD-2-Clause", "permissive", ("redistribution",), _BSD_GRANT),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        ("redistribution", "endorse"),
        f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}",
    ),
    LicenseTemplate(
        "Apache-2.0",
        "permissive",
        ("apache", "2.0"),
        "Licensed under the Apache License, Version 2.0",
    ),
    LicenseTemplate("Apache-2.0", "permissive", ("apache", "2.0"), _APACHE_HEADER),
    LicenseTemplate(
        "Artistic-1.0", "permissive", ("artistic", "package"), _ARTISTIC_PREAMBLE
    ),
    LicenseTemplate(
        "BSL-1.0", "permissive", ("boost", "license", "1.0"), _BOOST_HEADER
    ),
    LicenseTemplate(
        "Zlib",
        "permissive",
        ("permission", "anyone", "including", "freely"),
        _ZLIB_GRANT,
    ),
    *_gnu_templates("GPL-1.0", "1", "February 1989"),
    *_gnu_templates("GPL-2.0", "2", "June 1991"),
    *_gnu_templates("GPL-3.0", "3", "29 June 2007"),
    *_gnu_templates("LGPL-2.0", "2", "June 1991", "Library"),
    *_gnu_templates("LGPL-2.1", "2.1", "February 1999", "Lesser"),
    *_gnu_templates("LGPL-3.0", "3", "29 June 2007", "Lesser"),
    *_gnu_templates("AGPL-3.0", "3", "19 November 2007", "Affero"),
    LicenseTemplate(
        "GFDL-1.2",
        "copyleft",
        ("gnu", "documentation", "1.2"),
        _GFDL_HEADER.format(version="1.2"),
    ),
    LicenseTemplate(
        "GFDL-1.3",
        "copyleft",
        ("gnu", "documentation", "1.3"),
        _GFDL_HEADER.format(version="1.3"),
    ),
    LicenseTemplate("EPL-2.0", "copyleft", ("eclipse", "2.0"), _EPL_HEADER),
    LicenseTemplate("MPL-1.1", "copyleft", ("mozilla", "1.1"), _OLD_MPL_HEADER),
    LicenseTemplate("MPL-2.0", "copyleft", ("mozilla", "2.0"), _MPL_HEADER),
    *_creative_commons_templates("permissive", "BY", "Attribution"),
    *_creative_commons_templates("copyleft", "BY-SA", "Attribution-ShareAlike"),
    *_creative_commons_templates("proprietary", "BY-ND", "Attribution-NoDerivatives"),
    *_creative_commons_templates("noncommercial", "BY-NC", "Attribution-NonCommercial"),
    *_creative_commons_templates(
        "noncommercial", "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    *_creative_commons_templates(
        "proprietary", "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    LicenseTemplate("CC0-1.0", "public_domain", ("cc0",), "CC0 1.0"),
    LicenseTemplate("Unlicense", "public_domain", ("unencumbered",), _UNLICENSE),
)
TEMPLATES = (
    *_NOTICE_TEMPLATES,
    *dict.fromkeys(
        _spdx_template(template.license, template.category)
        for template in _NOTICE_TEMPLATES
    ),
    LicenseTemplate(
        ALL_RIGHTS_RESERVED,
        "proprietary",
        ("reserved", "rights", "all"),
        "All rights reserved",
    ),
)

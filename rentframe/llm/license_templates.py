"""Text templates for detecting common licenses."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """One text variant of a license. Bracketed phrases distinguish it from similar licenses and must match in full."""

    license: str
    terms: str
    text: str


def _build_notice_templates(
    license_id: str, terms: str, *names: str
) -> list[LicenseTemplate]:
    """Build templates for short notices that refer to a license by name or SPDX identifier."""
    notices = [
        f"{verb} under {name}"
        for name in names
        for verb in ("Licensed", "Released", "Distributed")
    ]
    return [
        LicenseTemplate(license_id, terms, text)
        for text in (*notices, f"[SPDX-License-Identifier: {license_id}]")
    ]


def _build_gnu_templates(
    license_id: str, name: str, version: str
) -> list[LicenseTemplate]:
    header = f"""This program is free software: you can redistribute it and/or modify it under the terms of the [{name}]
        as published by the Free Software Foundation, either [version {version}] of the License, or (at your option)
        any later version."""
    names = f"the [{name}], version [{version}]", f"the [{name} v{version}]"
    return [
        LicenseTemplate(license_id, "copyleft", header),
        *_build_notice_templates(license_id, "copyleft", *names),
    ]


def _build_creative_commons_templates(
    code: str, name: str, terms: str
) -> list[LicenseTemplate]:
    return [
        template
        for version in ("3.0", "4.0")
        for template in _build_notice_templates(
            f"CC-{code}-{version}",
            terms,
            f"[CC {code} {version}]",
            f"a [Creative Commons {name} {version}] License",
        )
    ]


# Key clauses of the licenses that are usually quoted rather than referenced by name.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
    notice and this permission notice shall be included in all copies or substantial portions of the Software."""
_APACHE = """Licensed under the [Apache] License, Version [2.0] (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at"""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
    [endorse] or [promote] products derived from this software without specific prior written permission."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies."""
_MPL = """This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2.0]. If a copy of the MPL
    was not distributed with this file, You can obtain one at"""
_UNLICENSE = """This is free and [unencumbered] software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
    binary, for any purpose, commercial or non-commercial, and by any means."""

TEMPLATES = (
    LicenseTemplate("MIT", "permissive", _MIT),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD),
    LicenseTemplate("BSD-3-Clause", "permissive", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate("ISC", "permissive", _ISC),
    LicenseTemplate("MPL-2.0", "copyleft", _MPL),
    LicenseTemplate("Unlicense", "public domain", _UNLICENSE),
    LicenseTemplate("All-Rights-Reserved", "reserved", "[All rights reserved]"),
    *_build_notice_templates("MIT", "permissive", "the [MIT License]"),
    *_build_notice_templates(
        "Apache-2.0",
        "permissive",
        "the [Apache] License, Version [2.0]",
        "the [Apache 2.0] License",
    ),
    *_build_notice_templates(
        "BSD-2-Clause", "permissive", "the [BSD 2-Clause] License"
    ),
    *_build_notice_templates(
        "BSD-3-Clause", "permissive", "the [BSD 3-Clause] License"
    ),
    *_build_notice_templates("ISC", "permissive", "the [ISC License]"),
    *_build_notice_templates(
        "MPL-2.0", "copyleft", "the [Mozilla] Public License, version [2.0]"
    ),
    *_build_notice_templates("CC0-1.0", "public domain", "[CC0] 1.0"),
    *_build_gnu_templates("GPL-2.0", "GNU General Public License", "2"),
    *_build_gnu_templates("GPL-3.0", "GNU General Public License", "3"),
    *_build_gnu_templates("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    *_build_gnu_templates("LGPL-3.0", "GNU Lesser General Public License", "3"),
    *_build_gnu_templates("AGPL-3.0", "GNU Affero General Public License", "3"),
    *_build_creative_commons_templates("BY", "Attribution", "permissive"),
    *_build_creative_commons_templates("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives", "no derivatives"
    ),
    *_build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial", "non-commercial"
    ),
    *_build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"
    ),
    *_build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non-commercial"
    ),
)

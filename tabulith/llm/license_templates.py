"""Names and standard notices used to detect common licences."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


class License(NamedTuple):
    """A licence identifier, its category (one of CATEGORIES), and templates to match, each at least three words."""

    name: str
    category: str
    templates: tuple[str, ...]


# Excerpts from the published standard licence texts.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies"""
_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at"""
_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
    or promote products derived from this software without specific prior written permission."""
_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
    MPL was not distributed with this file, You can obtain one at"""


def _make_gnu_license(short_name: str, title: str, version: str) -> License:
    notice = f"""you can redistribute it and/or modify it under the terms of the GNU {title} as published by the Free
        Software Foundation, either version {version} of the License, or (at your option) any later version"""
    aliases = (
        f"GNU {title}, version {version}",
        f"GNU {title} v{version}",
        f"under the {short_name}v{version}",
    )
    return License(f"{short_name}-{float(version)}", "copyleft", (*aliases, notice))


def _make_creative_commons_licenses(
    code: str, title: str, category: str
) -> tuple[License, ...]:
    return tuple(
        License(
            f"CC-{code}-{version}",
            category,
            (f"CC {code} {version}", f"Creative Commons {title} {version}"),
        )
        for version in ("3.0", "4.0")
    )


LICENSES = (
    License("CC0-1.0", "public_domain", ("CC0 1.0", "Creative Commons Zero")),
    License(
        "Unlicense",
        "public_domain",
        ("This is free and unencumbered software released into the public domain",),
    ),
    License(
        "MIT",
        "permissive",
        ("the MIT License", "SPDX-License-Identifier: MIT", _MIT_GRANT),
    ),
    License("ISC", "permissive", ("the ISC License", _ISC_GRANT)),
    License(
        "Apache-2.0",
        "permissive",
        ("Apache License, Version 2.0", "Apache License 2.0", _APACHE_NOTICE),
    ),
    License("BSD-2-Clause", "permissive", ("BSD 2-Clause", _BSD_CLAUSES)),
    License(
        "BSD-3-Clause",
        "permissive",
        ("BSD 3-Clause", f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    ),
    *_make_creative_commons_licenses("BY", "Attribution", "permissive"),
    License(
        "MPL-2.0",
        "copyleft",
        (
            "Mozilla Public License 2.0",
            "Mozilla Public License Version 2.0",
            _MPL_NOTICE,
        ),
    ),
    _make_gnu_license("LGPL", "Lesser General Public License", "2.1"),
    _make_gnu_license("LGPL", "Lesser General Public License", "3"),
    _make_gnu_license("GPL", "General Public License", "2"),
    _make_gnu_license("GPL", "General Public License", "3"),
    _make_gnu_license("AGPL", "Affero General Public License", "3"),
    *_make_creative_commons_licenses("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_make_creative_commons_licenses(
        "BY-ND", "Attribution-NoDerivatives", "no_derivatives"
    ),
    *_make_creative_commons_licenses(
        "BY-NC", "Attribution-NonCommercial", "non_commercial"
    ),
    *_make_creative_commons_licenses(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"
    ),
    *_make_creative_commons_licenses(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"
    ),
    License("all-rights-reserved", "proprietary", ("All rights reserved",)),
)

"""Reference texts of common license notices."""

from typing import NamedTuple

# Ordered from least to most restrictive.
FAMILIES = ("public_domain", "permissive", "copyleft", "non_commercial", "proprietary")

# This copyright line also appears at the start of standard open-source license headers.
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"


class Notice(NamedTuple):
    """A license notice's text and the distinguishing keywords `required` for a match."""

    license: str
    family: str
    required: str
    text: str


def _gnu_notices(license: str, variant: str, version: str) -> list[Notice]:
    name = f"GNU {variant} General Public License"
    required = f"GNU {variant} {version}"
    header = f"""This program is free software: you can redistribute it and/or modify it under the
        terms of the {name} as published by the Free Software Foundation, either version {version}
        of the License, or (at your option) any later version."""
    texts = (f"Licensed under the {name}, version {version}", header)
    return [Notice(license, "copyleft", required, text) for text in texts]


def _creative_commons_notices(code: str, name: str, family: str) -> list[Notice]:
    long_texts = (
        f"Licensed under a Creative Commons {name} 4.0 International License",
        f"Available under the Creative Commons {name} License",
    )
    short_notice = Notice(f"CC-{code}", family, f"CC {code}", f"CC {code} 4.0")
    return [
        short_notice,
        *(Notice(f"CC-{code}", family, f"Commons {name}", text) for text in long_texts),
    ]


def _spdx_notices(family: str, *licenses: str) -> list[Notice]:
    return [
        Notice(name, family, f"SPDX {name}", f"SPDX-License-Identifier: {name}")
        for name in licenses
    ]


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
    file except in compliance with the License. You may obtain a copy of the License at"""
_APACHE_LINE = "Licensed under the Apache License, Version 2.0"
_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE = "This is free and unencumbered software released into the public domain."

NOTICES = (
    Notice("Unlicense", "public_domain", "unencumbered", _UNLICENSE),
    Notice(
        "CC0-1.0", "public_domain", "CC0", "CC0 1.0 Universal Public Domain Dedication"
    ),
    Notice("MIT", "permissive", "MIT", "Released under the MIT License"),
    Notice("MIT", "permissive", "", _MIT),
    Notice("ISC", "permissive", "", _ISC),
    Notice("BSD-2-Clause", "permissive", "", _BSD),
    Notice("BSD-3-Clause", "permissive", "endorse", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    Notice("Apache-2.0", "permissive", "Apache 2", _APACHE_LINE),
    Notice("Apache-2.0", "permissive", "Apache 2", _APACHE),
    Notice("MPL-2.0", "copyleft", "Mozilla 2", _MOZILLA),
    *_gnu_notices("GPL-2.0", "", "2"),
    *_gnu_notices("GPL-3.0", "", "3"),
    *_gnu_notices("LGPL-2.1", "Lesser", "2.1"),
    *_gnu_notices("LGPL-3.0", "Lesser", "3"),
    *_gnu_notices("AGPL-3.0", "Affero", "3"),
    *_creative_commons_notices("BY", "Attribution", "permissive"),
    *_creative_commons_notices("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_creative_commons_notices("BY-NC", "Attribution-NonCommercial", "non_commercial"),
    *_creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"
    ),
    *_creative_commons_notices("BY-ND", "Attribution-NoDerivatives", "proprietary"),
    *_creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "proprietary"
    ),
    *_spdx_notices("public_domain", "Unlicense", "CC0-1.0"),
    *_spdx_notices(
        "permissive", "MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0"
    ),
    *_spdx_notices(
        "copyleft", "MPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"
    ),
    Notice(ALL_RIGHTS_RESERVED, "proprietary", "", "All rights reserved"),
)

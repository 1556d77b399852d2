"""Text templates for common licenses and their standard notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a license, identified by its SPDX id where it has one.

    `required` holds the words that distinguish it from similar licenses; a match must align all of
    them. The first is used as the search keyword, so it should be a rare word.
    """

    license: str
    category: str
    required: str
    text: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software. Permission is
granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions"""

_BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a
copy of the software and accompanying documentation covered by this license (the "Software") to use,
reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works
of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject
to the following"""

_GFDL = """Permission is granted to copy, distribute and/or modify this document under the terms of
the GNU Free Documentation License, Version {version}"""

# Licenses that notices reference by name: (SPDX id, category, required words, name).
_NAMED_LICENSES = (
    ("BSD-2-Clause", "permissive", "BSD 2", "BSD 2-Clause License"),
    ("BSD-3-Clause", "permissive", "BSD 3", "BSD 3-Clause License"),
    (
        "BSL-1.0",
        "permissive",
        "Boost software license",
        "Boost Software License, Version 1.0",
    ),
    ("EPL-1.0", "copyleft", "Eclipse 1", "Eclipse Public License 1.0"),
    ("EPL-2.0", "copyleft", "Eclipse 2", "Eclipse Public License 2.0"),
    ("ISC", "permissive", "ISC license", "ISC License"),
    ("ODbL-1.0", "copyleft", "ODbL", "Open Database License (ODbL) v1.0"),
    ("OFL-1.1", "copyleft", "SIL font", "SIL Open Font License, Version 1.1"),
)

# GNU licenses: (SPDX id, qualifier before "General", version).
_GNU = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)
_GNU_NOTICES = (
    "licensed under the GNU {kind} General Public License, version {version}",
    """is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}
    General Public License as published by the Free Software Foundation, either version {version}
    of the License""",
)

# Creative Commons licenses: (code, spelled-out conditions, category).
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

_TEXT_TEMPLATES = (
    Template("MIT", "permissive", "MIT license", "released under the MIT License"),
    Template("MIT", "permissive", "MIT license", "licensed under the MIT License"),
    Template("MIT", "permissive", "permission", _MIT),
    Template("ISC", "permissive", "permission fee", _ISC),
    Template("BSD-2-Clause", "permissive", "redistributions", _BSD),
    Template(
        "BSD-3-Clause",
        "permissive",
        "redistributions endorse",
        f"{_BSD} {_BSD_THIRD_CLAUSE}",
    ),
    Template(
        "Apache-2.0",
        "permissive",
        "Apache 2",
        "licensed under the Apache License, Version 2.0",
    ),
    Template("Apache-2.0", "permissive", "Apache 2", _APACHE),
    Template(
        "MPL-2.0",
        "copyleft",
        "Mozilla 2",
        "licensed under the Mozilla Public License 2.0",
    ),
    Template("MPL-2.0", "copyleft", "Mozilla 2", _MPL),
    Template("Unlicense", "public domain", "unencumbered", _UNLICENSE),
    Template("Zlib", "permissive", "redistribute alter freely", _ZLIB),
    Template("BSL-1.0", "permissive", "accompanying organization transmit", _BOOST),
    Template("CC0-1.0", "public domain", "CC0", "under CC0 1.0 Universal"),
    Template("All-Rights-Reserved", "restricted", "reserved", "all rights reserved"),
    *(
        Template(*fields, f"licensed under the {name}")
        for *fields, name in _NAMED_LICENSES
    ),
    *(
        Template(
            f"GFDL-{ver}",
            "copyleft",
            f"GNU documentation {ver}",
            _GFDL.format(version=ver),
        )
        for ver in ("1.2", "1.3")
    ),
    *(
        Template(
            name,
            "copyleft",
            f"GNU {kind} {version}",
            text.format(kind=kind, version=version),
        )
        for name, kind, version in _GNU
        for text in _GNU_NOTICES
    ),
    *(
        Template(
            f"CC-{code}-{version}",
            category,
            f"{name} {version}",
            f"licensed under {name} {version}",
        )
        for code, conditions, category in _CREATIVE_COMMONS
        for version in ("2.0", "2.5", "3.0", "4.0")
        for name in (f"CC {code}", f"Creative Commons {conditions}")
    ),
)

# One-line SPDX tags that declare these licenses in source files.
_SPDX_TAG_TEMPLATES = tuple(
    Template(name, category, f"SPDX {name}", f"SPDX-License-Identifier: {name}")
    for name, category in dict.fromkeys(template[:2] for template in _TEXT_TEMPLATES)
    if name != "All-Rights-Reserved"
)

TEMPLATES = (*_TEXT_TEMPLATES, *_SPDX_TAG_TEMPLATES)

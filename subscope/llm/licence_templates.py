"""Statements, notices and openings of licence texts, by SPDX identifier.

A whole licence text is known by its opening or, if it is short, by its grant.
The same statement is given for each version and variant of a licence, so that
the nearest one can be told from the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:")
_BSD_2 = (f"{_BSD} Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
          "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
          "documentation and/or other materials provided with the distribution.")
_BSD_3 = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
          "this software without specific prior written permission.")
_BSD_4 = ("All advertising materials mentioning features or use of this software must display the following acknowledgement: This product "
          "includes software developed by")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished "
        "to do so")
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

_NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
     "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("MIT", "Released under the MIT License."),
    ("MIT", f"{_MIT}, subject to the following conditions:"),
    ("MIT-0", f"{_MIT}. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", f"{_ISC}. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", f"{_BSD_2} {_BSD_3}"),
    ("BSD-4-Clause", f"{_BSD_2} {_BSD_4} the organization. {_BSD_3}"),
    ("LicenseRef-BSD", _BSD),  # the opening alone doesn't tell how many clauses follow
    ("LicenseRef-BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in "
     "compliance with the License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to "
     "the public domain worldwide."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
     "documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages "
     "arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial "
     "applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("WTFPL", "DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE"),
]

#: Names by which texts refer to a licence.
_NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"], "Apache-1.1": ["Apache Software License, Version 1.1"],
    "MIT": ["MIT License"], "ISC": ["ISC License"], "Zlib": ["zlib License"], "Unlicense": ["Unlicense"], "PostgreSQL": ["PostgreSQL License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"], "0BSD": ["Zero-Clause BSD License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"], "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0"], "EPL-1.0": ["Eclipse Public License, Version 1.0", "Eclipse Public License 1.0"],
    "CDDL-1.0": ["Common Development and Distribution License, Version 1.0"], "CDDL-1.1": ["Common Development and Distribution License, Version 1.1"],
    "BSL-1.0": ["Boost Software License, Version 1.0"], "Artistic-2.0": ["Artistic License 2.0"], "Artistic-1.0": ["Artistic License 1.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1"], "EUPL-1.2": ["European Union Public Licence, Version 1.2"], "MS-PL": ["Microsoft Public License"],
    "GFDL-1.2-or-later": ["GNU Free Documentation License, Version 1.2 or any later version"],
    "GFDL-1.3-or-later": ["GNU Free Documentation License, Version 1.3 or any later version"],
    "GFDL-1.2-only": ["GNU Free Documentation License, Version 1.2"], "GFDL-1.3-only": ["GNU Free Documentation License, Version 1.3"],
}
#: Short and full name, version and date of the GNU licences.
_GNU = [
    ("GPL", "GNU General Public License", "1.0", "February 1989"), ("GPL", "GNU General Public License", "2.0", "June 1991"),
    ("GPL", "GNU General Public License", "3.0", "29 June 2007"), ("LGPL", "GNU Library General Public License", "2.0", "June 1991"),
    ("LGPL", "GNU Lesser General Public License", "2.1", "February 1999"), ("LGPL", "GNU Lesser General Public License", "3.0", "29 June 2007"),
    ("AGPL", "GNU Affero General Public License", "3.0", "19 November 2007"),
]
#: The terms of the Creative Commons licences, in the two spellings of their names.
_TERMS = {
    "BY": ["Attribution"], "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"], "BY-NC": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}
_REGIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}


def _gnu() -> Iterator[tuple[str, str]]:
    for short, name, full, date in _GNU:
        version = full.removesuffix(".0")
        only, later = f"{short}-{full}-only", f"{short}-{full}-or-later"
        for said in dict.fromkeys([version, full]):
            yield only, f"This work is licensed under the {name}, version {said}."
            yield only, f"under the {name} v{said}"
            yield later, f"under the {name}, version {said} or later"
            yield later, f"under the {name} v{said} or later"
            yield later, f"under the {name}, version {said} or any later version"
            yield later, f"under the {name}, version {said} or (at your option) any later version"
            yield only, f"SPDX-License-Identifier: {short}-{said}"
        yield only, f"under the {short}v{version}"
        yield later, f"under the {short}v{version} or later"
        yield only, f"it under the terms of the {name} version {version} as published by the Free Software Foundation"
        yield only, f"it under the terms of version {version} of the {name} as published by the Free Software Foundation"
        for program in "program", "library":
            for either in f"either version {version}", f"version {version}":
                yield later, (f"This {program} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the "
                              f"Free Software Foundation, {either} of the License, or (at your option) any later version.")
            yield only, (f"This {program} is free software; you can redistribute it and/or modify it under the terms of the {name} as published by the "
                         f"Free Software Foundation; version {version} of the License.")
        yield only, f"{name} Version {version}, {date} Copyright (C) {date[-4:]} Free Software Foundation, Inc."


def _creative_commons() -> Iterator[tuple[str, str]]:
    for terms, names in _TERMS.items():
        for version, region in _REGIONS.items():
            licence = f"CC-{terms}-{version}"
            for name in names:
                yield licence, f"This work is licensed under a Creative Commons {name} {version} {region} License."
                yield licence, f"under the Creative Commons {name} {version} License"
            yield licence, f"Licensed under CC {terms} {version}."
            yield licence, f"creativecommons.org/licenses/{terms}/{version}"
    yield "CC0-1.0", "under the Creative Commons CC0 1.0 Universal"
    yield "CC0-1.0", "Licensed under CC0 1.0."
    yield "CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"


def _short(licences: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Statements by a licence's short name."""
    names = [(x, x) for x in licences if not x.endswith(("-only", "-or-later"))]
    for short, _, full, _ in _GNU:
        version = full.removesuffix(".0")
        names += [(f"{short}-{full}-only", f"{gnu}{short}{said}") for gnu in ("", "GNU ") for said in dict.fromkeys([f"-{full}", f"v{version}", f" v{version}", f" {version}", f"v{full}"])]
    for licence, name in names:
        yield licence, f"License: {name}"
        if re.search(r"\W", name):
            yield from ((licence, f"under {the}{name}") for the in ("", "the "))
        else:  # "under" alone may mean something else, as in "studied under MIT professors"
            yield from ((licence, f"{said} under {name}") for said in ("licensed", "released", "distributed", "available", "published"))


def _all() -> list[tuple[str, str]]:
    named = [(licence, f"under {the}{name}") for licence, names in _NAMES.items() for name in names for the in ("the ", "")]
    known = [*_NOTICES, *named, *_gnu(), *_creative_commons()]
    licences = [x for x in dict.fromkeys(x for x, _ in known) if "LicenseRef" not in x]
    return list(dict.fromkeys([*known, *((x, f"SPDX-License-Identifier: {x}") for x in licences), *_short(licences)]))


TEMPLATES: list[tuple[str, str]] = _all()

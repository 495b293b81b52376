"""Templates for identifying common public licences: titles, standard notices and short full texts."""

ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

# SPDX identifiers mapped to the licence names used in one-line notices.
_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the New BSD License"),
    "Apache-2.0": ("the Apache License, Version 2.0",),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "Unlicense": ("the Unlicense",),
}

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option)
any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more
details. You should have received a copy of the {name} along with this program."""
# The name, version and date in the title of each GNU licence.
_GNU_TITLES = {
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
}

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.""",
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_NO_ENDORSEMENT),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means.""",
    **{
        spdx: _GNU_NOTICE.format(name=name, version=version)
        for spdx, (name, version, _) in _GNU_TITLES.items()
    },
}

# (licence identifier, template text) pairs. A licence can have several templates.
TEMPLATES = (
    *TEXTS.items(),
    *(
        (spdx, f"Licensed under {name}")
        for spdx, names in _NAMES.items()
        for name in names
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _NAMES),
    *(
        (spdx, f"{name} Version {version}, {date}")
        for spdx, (name, version, date) in _GNU_TITLES.items()
    ),
    (ALL_RIGHTS_RESERVED, "All rights reserved"),
)

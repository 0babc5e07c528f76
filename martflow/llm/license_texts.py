"""Texts of well-known licences, by SPDX identifier, and one-line notices that name one.

Long texts are files in `licenses_in_full`, which only the driver reads.
"""

from collections.abc import Iterator
from importlib.resources import files

_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS{holders} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
""" + _WARRANTY.replace("{holders}", " OR COPYRIGHT HOLDERS")
_ISC_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
_BSD_START = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public at large and to
the detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity
of all present and future rights to this software under copyright law.
""" + _WARRANTY.replace("{holders}", "")

LICENSES = {
    "MIT": (_MIT, "MIT License\n" + _MIT, "The MIT License (MIT)\n" + _MIT, "Released under the MIT License."),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies." + _ISC_WARRANTY,
        "Released under the ISC License.",
    ),
    "0BSD": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted." + _ISC_WARRANTY,
    ),
    "BSD-2-Clause": (_BSD_START + _BSD_WARRANTY, "BSD 2-Clause License\n" + _BSD_START + _BSD_WARRANTY),
    "BSD-3-Clause": (_BSD_START + _BSD_NAMES + _BSD_WARRANTY, "BSD 3-Clause License\n" + _BSD_START + _BSD_NAMES + _BSD_WARRANTY),
    "Apache-2.0": (_APACHE_NOTICE, _APACHE_NOTICE.split(";")[0]),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (_UNLICENSE, _UNLICENSE + "For more information, please refer to <http://unlicense.org/>", _UNLICENSE.strip().split("\n")[0]),
}
for _name, _program, _version in (
    ("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
):
    _start = f"{{}} is free software: you can redistribute it and/or modify it under the terms of the {_program} as published by the Free Software Foundation, "
    for _what in ("This program", "This library"):
        LICENSES[f"{_name}-or-later"] = (
            *LICENSES.get(f"{_name}-or-later", ()),
            _start.format(_what) + f"either version {_version} of the License, or (at your option) any later version.",
        )
        LICENSES[f"{_name}-only"] = (*LICENSES.get(f"{_name}-only", ()), _start.format(_what) + f"version {_version} of the License.")

#: What notices call a licence, besides its identifier.
NAMES = {
    "MIT": ("MIT License", "Expat License"),
    "ISC": ("ISC License",),
    "0BSD": ("Zero-Clause BSD License", "BSD Zero Clause License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache License v2.0", "Apache License v2"),
    "MPL-1.1": ("Mozilla Public License 1.1", "Mozilla Public License, version 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"),
    "Unlicense": ("Unlicense",),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal", "Creative Commons CC0 License"),
    "GFDL-1.3-only": ("GNU Free Documentation License, version 1.3", "GNU Free Documentation License 1.3"),
}
for _short, _long, _versions in (
    ("GPL", "General Public License", ("2.0", "3.0")), ("LGPL", "Lesser General Public License", ("2.1", "3.0")), ("AGPL", "Affero General Public License", ("3.0",)),
):
    for _full in _versions:
        _v = _full.removesuffix(".0")
        _called = [f"{_gnu}{_short}{_to}{n}" for _gnu in ("", "GNU ") for _to in ("v", " v", " ") for n in {_v, _full}]
        _called += [f"GNU {_long}{_to}{n}" for _to in (" v", " ", ", version ") for n in {_v, _full}]
        NAMES[f"{_short}-{_full}-only"] = (*_called, f"{_short}-{_full}")
        NAMES[f"{_short}-{_full}-or-later"] = (*[f"{_one} or later" for _one in _called], f"{_short}-{_full} or later")
for _short, _long in (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _v in ("2.0", "2.5", "3.0", "4.0"):
        _area = {"4.0": "International", "3.0": "Unported"}.get(_v, "Generic")
        _called = (f"Creative Commons {_long} {_v}", f"Creative Commons {_long} {_v} {_area}")
        NAMES[f"CC-{_short}-{_v}"] = (f"CC {_short} {_v}", f"CC {_short} {_v} {_area}", *_called, *[f"{_one} License" for _one in _called])

_UNDER = (
    "Licensed under", "Released under", "Distributed under", "This work is licensed under", "This project is licensed under",
    "This software is licensed under", "This content is licensed under", "This software is released under", "License:",
)


def known_texts() -> Iterator[tuple[str, str]]:
    """Each licence's identifier with each of its texts, usual notices and identifier lines."""
    for name, texts in LICENSES.items():
        yield from ((name, text) for text in texts)
    for file in files(__package__).joinpath("licenses_in_full").iterdir():
        text = file.read_text(encoding="utf-8")
        # Copies often leave out the advice that follows the terms, and name either kind of address.
        end = text.find("END OF TERMS AND CONDITIONS")
        terms = [text, text[:end], text[:end] + "END OF TERMS AND CONDITIONS"] if end > 0 else [text]
        for one in terms:
            for scheme in ("http://", "https://"):
                yield file.name.removesuffix(".txt"), one.replace("https://", "http://").replace("http://", scheme)
            yield file.name.removesuffix(".txt"), one
    for name, called in NAMES.items():
        yield name, f"SPDX-License-Identifier: {name}"
        for one in {name, *called}:
            if one.startswith(("GPL-", "LGPL-", "AGPL-")):
                yield name, f"SPDX-License-Identifier: {one}"
            yield from ((name, f"{under} {article}{one}") for under in _UNDER for article in (("", "the ", "a ") if one.startswith("C") else ("", "the ")))
